"""Sinks: JSON Lines folders and topics."""

from fieldgate.sinks.files import OverlappingPaths, check_no_overlap, read_json_folder, write_json, write_json_copies
from fieldgate.sinks.topics import FolderTopicLog, KafkaWriter, TopicWriter, message_frame, publish, publish_missing

__all__ = [
    "OverlappingPaths", "check_no_overlap", "read_json_folder", "write_json", "write_json_copies",
    "FolderTopicLog", "KafkaWriter", "TopicWriter", "message_frame", "publish", "publish_missing",
]

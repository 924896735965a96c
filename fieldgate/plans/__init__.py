"""Dataflow specs: checks, the runner, incremental intake and read-back of deliveries."""

"""A small character tagger in numpy: bidirectional LSTM states scored by a linear-chain CRF.

Characters enter as a few classes (digit, small letter, `@`, ...).  Two LSTMs
read a window from both ends, their states score the tags of every character,
and learned transitions between tags make the best sequence consistent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HIDDEN = 8
#: characters that share an input class; digits, letters and everything else have classes of their own
SIGNS = ("@", ".", "-", "+", "(", ")", "_%", ":/", ",;", " ", "\n\r\t", "=#*&$", "'\"[]{}<>")
CLASSES = len(SIGNS) + 5


def _class_table() -> np.ndarray:
    table = np.full(256, len(SIGNS), np.uint8)
    for code in range(256):
        char = chr(code)
        if char.isdigit() and char.isascii():
            table[code] = len(SIGNS) + 1
        elif char.isalpha():
            table[code] = len(SIGNS) + (4 if not char.isascii() else 3 if char.isupper() else 2)
    for number, chars in enumerate(SIGNS):
        table[[ord(c) for c in chars]] = number
    return table


_TABLE = _class_table()


def char_classes(text: str) -> np.ndarray:
    """One input class per character."""
    return _TABLE[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)]


def _lstm_step(z: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """New state from summed inputs (gates in, forget, out at half scale, then the update)."""
    gates = np.tanh(z)
    i, f, o = (0.5 + 0.5 * gates[:, k * HIDDEN : (k + 1) * HIDDEN] for k in range(3))
    g = gates[:, 3 * HIDDEN :]
    c = f * c + i * g
    return o * np.tanh(c), c, gates


@dataclass
class Tagger:
    """Weights: per direction an input table and a recurrent matrix, then scores and transitions of tags."""

    inputs: np.ndarray  # 2 x CLASSES x 4 HIDDEN
    recurrent: np.ndarray  # 2 x HIDDEN x 4 HIDDEN
    scores: np.ndarray  # 2 HIDDEN x tags
    bias: np.ndarray  # tags
    moves: np.ndarray  # tags x tags

    @classmethod
    def untrained(cls, tags: int) -> Tagger:
        rng = np.random.default_rng(11)
        inputs = rng.normal(0, 0.3, (2, CLASSES, 4 * HIDDEN))
        inputs[:, :, HIDDEN : 2 * HIDDEN] += 0.5  # remember at first
        return cls(*(x.astype(np.float32) for x in (
            inputs, rng.normal(0, 0.3, (2, HIDDEN, 4 * HIDDEN)), rng.normal(0, 0.3, (2 * HIDDEN, tags)), np.zeros(tags), np.zeros((tags, tags))
        )))

    def emissions(self, flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Tag scores (tags x characters) of the windows, laid out as the windows lie in `flat`.

        Windows must come longest first; shorter ones drop out as the pass goes on.
        """
        tags, widest = len(self.bias), len(sizes)
        longest = int(sizes[0])
        active = np.searchsorted(-sizes, -np.arange(longest), side="left").tolist()
        by_step = np.zeros((longest, tags, widest), np.float32)
        for way in (0, 1):
            h = c = np.zeros((HIDDEN, widest), np.float32)  # a row per unit, so that all steps run along memory
            part = np.ascontiguousarray(self.scores[way * HIDDEN : (way + 1) * HIDDEN].T)
            table, recurrent = np.ascontiguousarray(self.inputs[way].T), np.ascontiguousarray(self.recurrent[way].T)
            for t, n in enumerate(active):
                place = starts[:n] + t if way == 0 else starts[:n] + sizes[:n] - 1 - t
                z = table.take(flat[place], axis=1)
                z += recurrent @ h[:, :n]
                np.tanh(z, out=z)
                gates = z[: 3 * HIDDEN]
                gates *= 0.5
                gates += 0.5
                c = gates[HIDDEN : 2 * HIDDEN] * c[:, :n]
                c += gates[:HIDDEN] * z[3 * HIDDEN :]
                h = np.tanh(c)
                h *= gates[2 * HIDDEN :]
                if way == 0:
                    by_step[t, :, :n] = part @ h
                else:
                    by_step[sizes[:n] - 1 - t, :, np.arange(n)] += (part @ h).T
        out = np.empty((tags, len(flat)), np.float32)
        for t, n in enumerate(active):
            out[:, starts[:n] + t] = by_step[t, :, :n]
        out += self.bias[:, None]
        return out

    def stretches(self, scores: np.ndarray, starts: np.ndarray) -> list[tuple[int, int]]:
        """Where a tag other than 0 could pay off, in the layout of `emissions`.

        Sums the most that each character could gain over tag 0, starting anew
        whenever nothing is left; only runs that outweigh entering and leaving
        tag 0 need decoding, and all other characters have tag 0.
        """
        gain = self.moves - self.moves[0, 0]
        inside, around = float(gain[1:, 1:].max()), float(gain[0, 1:].max() + gain[1:, 0].max())
        each = (scores[1:].max(axis=0) - scores[0] + inside).astype(np.float64)
        each[starts] = -1e6  # windows do not run into each other; a window's first character joins a run that follows it
        total = np.cumsum(each)
        left = total - np.minimum.accumulate(total)
        edges = np.flatnonzero(np.diff(left > 0, prepend=False, append=False))
        if not len(edges):
            return []
        highest = np.maximum.reduceat(np.append(left, 0), edges)[::2]
        runs = highest > inside - around
        begin, end = edges[::2][runs], edges[1::2][runs]
        begin = begin - np.isin(begin - 1, starts)
        return list(zip(begin.tolist(), end.tolist(), strict=True))

    def best_tags(self, emissions: np.ndarray) -> np.ndarray:
        """The best tag sequence of one stretch with tag 0 on both sides (Viterbi)."""
        back = np.zeros(emissions.shape, np.int64)
        score = self.moves[0] + emissions[0]
        for t in range(1, len(emissions)):
            total = score[:, None] + self.moves
            back[t] = total.argmax(axis=0)
            score = total.max(axis=0) + emissions[t]
        tags = np.zeros(len(emissions), np.int64)
        tags[-1] = (score + self.moves[:, 0]).argmax()
        for t in range(len(emissions) - 1, 0, -1):
            tags[t - 1] = back[t, tags[t]]
        return tags

    def loss_and_gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean negative log-likelihood of tag sequences `y` for windows `x` (both n x length)."""
        n, length = x.shape
        states, kept = [], []
        for way in (0, 1):
            h = c = np.zeros((n, HIDDEN), np.float32)
            hs, memory = np.zeros((length, n, HIDDEN), np.float32), []
            for t in range(length) if way == 0 else range(length - 1, -1, -1):
                before = (h, c)
                h, c, gates = _lstm_step(self.inputs[way][x[:, t]] + h @ self.recurrent[way], c)
                hs[t] = h
                memory.append((t, *before, c, gates))
            states.append(hs)
            kept.append(memory)
        both = np.concatenate(states, axis=2)
        em = both @ self.scores + self.bias
        forward, backward = np.zeros_like(em), np.zeros_like(em)
        forward[0] = em[0]
        for t in range(1, length):
            forward[t] = em[t] + _log_sum(forward[t - 1][:, :, None] + self.moves, 1)
        for t in range(length - 2, -1, -1):
            backward[t] = _log_sum((em[t + 1] + backward[t + 1])[:, None, :] + self.moves, 2)
        total = _log_sum(forward[-1], 1)
        by_em = np.exp(forward + backward - total[None, :, None])
        by_moves = np.exp(forward[:-1][..., None] + self.moves + (em[1:] + backward[1:])[:, :, None, :] - total[None, :, None, None]).sum(axis=(0, 1))
        rows, times = np.arange(n), np.arange(length)[:, None]
        gold = em[times, rows, y.T].sum() + self.moves[y[:, :-1], y[:, 1:]].sum()
        by_em[times, rows, y.T] -= 1
        np.subtract.at(by_moves, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
        by_state = by_em @ self.scores.T
        by_inputs, by_recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        for way in (0, 1):
            dh = dc = np.zeros((n, HIDDEN), np.float32)
            for t, h0, c0, c1, gates in reversed(kept[way]):
                dh = dh + by_state[t][:, way * HIDDEN : (way + 1) * HIDDEN]
                i, f, o = (0.5 + 0.5 * gates[:, k * HIDDEN : (k + 1) * HIDDEN] for k in range(3))
                g, squashed = gates[:, 3 * HIDDEN :], np.tanh(c1)
                dc = dc + dh * o * (1 - squashed**2)
                dz = np.concatenate([dc * g * 0.5, dc * c0 * 0.5, dh * squashed * 0.5, dc * i], axis=1) * (1 - gates**2)
                np.add.at(by_inputs[way], x[:, t], dz)
                by_recurrent[way] += h0.T @ dz
                dh, dc = dz @ self.recurrent[way].T, dc * f
        by_scores = np.tensordot(both, by_em, axes=([0, 1], [0, 1]))
        return float(total.sum() - gold) / n, [g / n for g in (by_inputs, by_recurrent, by_scores, by_em.sum(axis=(0, 1)), by_moves)]

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 250, batch: int = 128, rate: float = 0.03) -> float:
        """Adam over random batches, with the rate falling to a tenth; returns the last mean loss."""
        rng = np.random.default_rng(5)
        weights = [self.inputs, self.recurrent, self.scores, self.bias, self.moves]
        m, v = ([np.zeros_like(w) for w in weights] for _ in range(2))
        recent = 0.0
        for step in range(1, steps + 1):
            rows = rng.choice(len(x), min(batch, len(x)), replace=False)
            loss, grads = self.loss_and_gradients(x[rows], y[rows])
            recent = loss if step == 1 else 0.95 * recent + 0.05 * loss
            pace = rate * (1 - 0.9 * step / steps)
            for w, g, a, b in zip(weights, grads, m, v, strict=True):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                w -= pace * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.999**step)) + 1e-6)
        return recent


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

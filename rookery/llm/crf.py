"""Linear-chain conditional random field over word shapes, on numpy batches.

A word is described by what it looks like (length, digits, letters, signs at
its edges and inside) and by the looks of its neighbours. Only short words
without digits are also told apart by their spelling, as "order" and "phone"
say what a number after them is. Training maximises the likelihood of a small labelled table;
decoding finds the best tags of many sequences at once by Viterbi.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SIGNS = "-.,:/+=()\"'_#@%$"


def looks(word: str) -> tuple[str, ...]:
    """The shape features of one word."""
    digits = sum(c.isdigit() for c in word)
    letters = sum(c.isalpha() for c in word)
    core = word.strip(".,;:!?\"'()*#$%&")
    kind = ("mixed" if digits and letters else "digits" if digits else "letters" if letters else "signs")
    parts = "-".join(str(len(p)) if p.isdigit() else "a" for p in core.replace(".", "-").split("-")[:5]) if digits and len(core) < 24 else ""
    size = next(k for k, most in enumerate((0, 1, 2, 4, 6, 9, 12, 15, 19, 31, 1 << 60)) if len(core) <= most)
    return (f"kind {kind}", f"size {kind} {size}", f"parts {parts}", f"digits {min(digits, 12)} {kind}",
            "inside " + "".join(s for s in _SIGNS if s in core), f"case {core[:1].isupper()} {kind}",
            "starts " + ("0" if core[:1] == "0" else "(" if word[:1] == "(" else kind),
            "word " + core.lower().rstrip("=") if letters and not digits and len(core) <= 12 else "word")


NEIGHBOURS = (0, -1, 1, -2)
WIDTH = len(looks("x")) * len(NEIGHBOURS)


@dataclass
class Crf:
    """``emit`` has a row for each known feature, its last row is for unknown ones; ``step[a, b]`` weighs tag b after a."""

    tags: list[str]
    features: dict[str, int]
    emit: np.ndarray
    step: np.ndarray

    def encode(self, words: list[str], learn: bool = False) -> np.ndarray:
        """Feature numbers: one row of ``WIDTH`` for each word."""
        shapes = [looks(w) for w in words]
        rows = np.full((len(words), WIDTH), -1, np.int64)
        for i in range(len(words)):
            names = [f"{k} {name}" for k in NEIGHBOURS for name in (shapes[i + k] if 0 <= i + k < len(words) else ("edge",))]
            for j, name in enumerate(names):
                if learn:
                    self.features.setdefault(name, len(self.features))
                rows[i, j] = self.features.get(name, -1)
        return rows

    def decode(self, sequences: list[np.ndarray], at_once: int = 4096) -> list[np.ndarray]:
        """The best tag numbers of each sequence of feature rows."""
        order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sequences)
        for start in range(0, len(order), at_once):
            own = order[start:start + at_once]
            sizes = np.array([len(sequences[i]) for i in own])
            scores = np.zeros((len(own), max(1, sizes.max()), len(self.tags)))
            for k, i in enumerate(own):
                scores[k, :sizes[k]] = self.emit[sequences[i]].sum(1)
            best, back = scores[:, 0], np.zeros(scores.shape, np.int64)
            for t in range(1, scores.shape[1]):
                going = int(np.searchsorted(-sizes, -t, side="left"))  # sequences longer than t come first
                paths = best[:going, :, None] + self.step
                back[:going, t] = paths.argmax(1)
                best = np.concatenate((paths.max(1) + scores[:going, t], best[going:]))
            tag = best.argmax(1)
            tags = np.zeros(scores.shape[:2], np.int64)
            for t in range(scores.shape[1] - 1, -1, -1):
                ending = t < sizes
                tags[ending, t] = tag[ending]
                tag = np.where(ending, back[np.arange(len(own)), t, tag], tag)
            for k, i in enumerate(own):
                found[i] = tags[k, :sizes[k]]
        return found


def train(sentences: list[tuple[list[str], list[str]]], outside: str, rounds: int = 250, rate: float = 0.1, decay: float = 0.002) -> Crf:
    """Fit words and their tags by gradient ascent on the penalised log-likelihood (Adam steps)."""
    tags = [outside, *sorted({t for _, own in sentences for t in own} - {outside})]
    s = len(tags)
    model = Crf(tags, {}, np.zeros((1, s)), np.zeros((s, s)))
    rows = [model.encode(words, learn=True) for words, _ in sentences]
    n, longest = len(rows), max(map(len, rows), default=1)
    x, y, real = np.full((n, longest, WIDTH), -1), np.zeros((n, longest), np.int64), np.zeros((n, longest), bool)
    for i, (row, (_, own)) in enumerate(zip(rows, sentences)):
        x[i, :len(row)], y[i, :len(row)], real[i, :len(row)] = row, [tags.index(t) for t in own], True
    model.emit = np.zeros((len(model.features) + 1, s))
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (model.emit, model.step)]
    truth = np.eye(s)[y] * real[:, :, None]
    known = x[real] % len(model.emit)  # the last row is for what is missing
    for k in range(1, rounds + 1):
        scores = np.zeros((n, longest, s))
        scores[real] = model.emit[known].sum(1)
        forward, backward = [scores[:, 0]], [np.zeros((n, s))]
        log_sum = lambda v, axis: np.log(np.exp(v - v.max(axis, keepdims=True)).sum(axis)) + v.max(axis)
        for t in range(1, longest):
            after = log_sum(forward[-1][:, :, None] + model.step, 1) + scores[:, t]
            forward.append(np.where(real[:, t, None], after, forward[-1]))
        for t in range(longest - 1, 0, -1):
            before = log_sum(model.step + (scores[:, t] + backward[-1])[:, None, :], 2)
            backward.append(np.where(real[:, t, None], before, backward[-1]))
        backward.reverse()
        total = log_sum(forward[-1], 1)
        share = np.exp(np.stack(forward, 1) + np.stack(backward, 1) - total[:, None, None]) * real[:, :, None]
        off, step = (truth - share)[real], np.zeros_like(model.step)
        emit = np.stack([np.bincount(known.ravel(), np.repeat(off[:, t], WIDTH), len(model.emit)) for t in range(s)], 1)
        for t in range(1, longest):
            pair = np.exp(forward[t - 1][:, :, None] + model.step + (scores[:, t] + backward[t])[:, None, :] - total[:, None, None])
            step += ((truth[:, t - 1, :, None] * truth[:, t, None, :] - pair) * real[:, t, None, None]).sum(0)
        emit[-1] = 0
        for weights, gradient, moment in ((model.emit, emit, moments[0]), (model.step, step, moments[1])):
            gradient = gradient - decay * n * weights
            moment[0] = 0.9 * moment[0] + 0.1 * gradient
            moment[1] = 0.99 * moment[1] + 0.01 * gradient ** 2
            weights += rate * (moment[0] / (1 - 0.9 ** k)) / (np.sqrt(moment[1] / (1 - 0.99 ** k)) + 1e-8)
        model.emit[-1] = 0
    return model

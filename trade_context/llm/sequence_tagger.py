"""A character tagger: a bidirectional LSTM scores the tags of each character, a CRF picks the best sequence of them.

Written in numpy, so that it trains in one task on a bounded sample and runs inside any task. Texts are read in windows
that overlap by half; a character takes its tag from the window in which it lies nearest to the middle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

WINDOW, STRIDE = 64, 32
MARGIN = (WINDOW - STRIDE) // 2
#: Characters are known by their ASCII code; all others are one letter, and PAD stands before and after a text.
OTHER, PAD, SYMBOLS = 128, 129, 130
HIDDEN = 24
BATCH, STEPS, RATE = 96, 500, 0.01
#: Windows that are tagged together.
TOGETHER = 1024


def symbols(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), OTHER).astype(np.uint8)


def windows(codes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Windows by number: the middle half of window k holds the characters from k * STRIDE on."""
    padded = np.pad(codes, (MARGIN, WINDOW), constant_values=PAD)
    return padded[numbers[:, None] * STRIDE + np.arange(WINDOW)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Tagger:
    """Weights by name. Those of the LSTM have one layer for each direction."""

    tags: int
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def start(self, draw: np.random.Generator) -> None:
        h = HIDDEN
        bias = np.zeros((2, 1, 4 * h))
        bias[..., h : 2 * h] = 1.0  # remember at first
        shapes = {
            "symbol": draw.normal(0, 0.3, (2, SYMBOLS, 4 * h)),
            "state": draw.normal(0, 1 / np.sqrt(h), (2, h, 4 * h)),
            "bias": bias,
            "score": draw.normal(0, 1 / np.sqrt(h), (2, h, self.tags)),
            "prior": np.zeros(self.tags),
            "follow": np.zeros((self.tags, self.tags)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in shapes.items()}

    def scores(self, codes: np.ndarray, keep: list | None = None) -> np.ndarray:
        """(place, window, tag): how well each tag fits. ``keep`` gathers what training needs of each step."""
        w, h = self.weights, HIDDEN
        both = np.stack([codes.T, codes.T[::-1]])
        drawn = np.stack([w["symbol"][d][both[d]] for d in (0, 1)], 1) + w["bias"]  # (place, direction, window, gate)
        state = memory = np.zeros((2, len(codes), h), np.float32)
        states = []
        for z in drawn:
            z = z + state @ w["state"]
            gates, new = _sigmoid(z[..., : 3 * h]), np.tanh(z[..., 3 * h :])
            before, memory = memory, gates[..., h : 2 * h] * memory + gates[..., :h] * new
            shown = np.tanh(memory)
            if keep is not None:
                keep.append((state, before, gates, new, shown))
            state = gates[..., 2 * h :] * shown
            states.append(state)
        found = np.stack(states) @ w["score"]  # (place, direction, window, tag)
        return found[:, 0] + found[::-1, 1] + w["prior"]

    def tag(self, codes: np.ndarray) -> np.ndarray:
        """The best sequence of tags of each window."""
        parts = [self._tag(codes[k : k + TOGETHER]) for k in range(0, len(codes), TOGETHER)]
        return np.concatenate(parts) if parts else np.zeros((0, WINDOW), np.uint8)

    def _tag(self, codes: np.ndarray) -> np.ndarray:
        scores, follow = self.scores(codes), self.weights["follow"]
        best, back = scores[0], []
        for here in scores[1:]:
            reached = best[:, :, None] + follow
            back.append(reached.argmax(1))
            best = reached.max(1) + here
        tag = best.argmax(1)
        found = [tag]
        for steps in reversed(back):
            tag = steps[np.arange(len(tag)), tag]
            found.append(tag)
        return np.stack(found[::-1], 1).astype(np.uint8)

    def slope(self, codes: np.ndarray, truth: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the true tags, and how it changes with each weight."""
        w, h, n = self.weights, HIDDEN, len(codes)
        steps: list = []
        scores = self.scores(codes, steps)
        top, most = scores.max(2, keepdims=True), w["follow"].max()
        fits, follow = np.exp(scores - top), np.exp(w["follow"] - most)
        ahead, behind, size = [], [np.ones_like(fits[0])], []
        for t, fit in enumerate(fits):
            reached = ahead[-1] @ follow * fit if t else fit
            size.append(reached.sum(1, keepdims=True))
            ahead.append(reached / size[-1])
        for t in range(len(fits) - 1, 0, -1):
            behind.append((fits[t] * behind[-1]) @ follow.T / size[t])
        ahead, behind, size = np.stack(ahead), np.stack(behind[::-1]), np.stack(size)
        true = np.eye(self.tags, dtype=np.float32)[truth.T]  # (place, window, tag)
        loss = np.log(size).sum() + top.sum() + most * n * (len(fits) - 1)
        loss -= (scores * true).sum() + w["follow"][truth[:, :-1], truth[:, 1:]].sum()
        off = (ahead * behind - true) / n

        def pairs(one: np.ndarray, two: np.ndarray) -> np.ndarray:
            return one.reshape(-1, self.tags).T @ two.reshape(-1, self.tags)

        joint = follow * pairs(ahead[:-1], (fits * behind / size)[1:]) - pairs(true[:-1], true[1:])
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        grad["follow"], grad["prior"] = joint / n, off.sum((0, 1))
        down = carried = np.zeros((2, n, h), np.float32)
        slopes = []  # of the gates, last place first
        outer = np.stack([off, off[::-1]], 1)
        for out, (_, before, gates, new, shown) in zip(outer[::-1], steps[::-1], strict=True):
            i, f, o = gates[..., :h], gates[..., h : 2 * h], gates[..., 2 * h :]
            down = down + out @ w["score"].transpose(0, 2, 1)
            carried = carried + down * o * (1 - shown**2)
            parts = carried * new * i * (1 - i), carried * before * f * (1 - f), down * shown * o * (1 - o), carried * i * (1 - new**2)
            slopes.append(np.concatenate(parts, 2))
            down, carried = slopes[-1] @ w["state"].transpose(0, 2, 1), carried * f
        for d, order in enumerate((codes.T, codes.T[::-1])):
            z = np.stack([s[d] for s in slopes[::-1]]).reshape(-1, 4 * h)
            before = np.stack([s[0][d] for s in steps]).reshape(-1, h)
            shown = np.stack([s[2][d][:, 2 * h :] * s[4][d] for s in steps]).reshape(-1, h)
            grad["bias"][d] = z.sum(0)
            grad["state"][d] = before.T @ z
            grad["score"][d] = shown.T @ outer[:, d].reshape(-1, self.tags)
            grad["symbol"][d] = (order.reshape(-1) == np.arange(SYMBOLS)[:, None]).astype(z.dtype) @ z
        return float(loss) / n, grad


def train(tags: int, examples, *, steps: int = STEPS, seed: int = 7) -> Tagger:
    """Fit a tagger by Adam steps. ``examples(draw)`` gives a batch: codes and true tags, each (window, place)."""
    draw = np.random.default_rng(seed)
    tagger = Tagger(tags)
    tagger.start(draw)
    mean = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    square = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    for step in range(1, steps + 1):
        _, grad = tagger.slope(*examples(draw))
        size = np.sqrt(sum(float((g**2).sum()) for g in grad.values()))
        rate = RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in grad.items():
            g = g / max(1.0, size / 5)
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g**2 - square[k])
            tagger.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return tagger

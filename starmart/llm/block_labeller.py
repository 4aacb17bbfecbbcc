"""Main-text extraction with a recurrent block labeller.

A bidirectional LSTM in numpy reads the blocks of a page in order, each as a
vector of its tag path and hashed words, and labels every block as main text or
not. So a block is judged in the context of the whole page. The model is trained
on pages composed from common layouts, which takes a few seconds on the driver.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.html_blocks import blocks
from starmart.llm.sample_pages import sample_page

#: Input features: hashed labels of the whole path, of its last element, hashed words, and four measures.
PATH, LAST, WORDS, MEASURES = 384, 192, 128, 4
INPUTS = PATH + LAST + WORDS + MEASURES
HIDDEN = 24

#: Training: pages composed, pages per step and steps.
PAGES, BATCH, STEPS = 1500, 24, 260

#: Pages are labelled together up to this many blocks, padding included.
BLOCKS_AT_ONCE = 16_384

#: Blocks of one page that are turned into features together.
FEATURES_AT_ONCE = 4096


@lru_cache(maxsize=200_000)
def _bucket(word: str, size: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % size


@lru_cache(maxsize=20_000)
def _path_features(path: tuple) -> np.ndarray:
    vector = np.zeros(PATH + LAST, np.float32)
    for own in path:
        for label in own:
            vector[_bucket(label, PATH)] = 1
    for own in path[-2:]:
        for label in own:
            vector[PATH + _bucket(label, LAST)] = 1
    return vector


def features(page_blocks: list[tuple]) -> np.ndarray:
    """One row of ``INPUTS`` numbers per block."""
    out = np.zeros((len(page_blocks), INPUTS), np.float32)
    for row, (path, text, linked) in zip(out, page_blocks, strict=True):
        row[: PATH + LAST] = _path_features(path)
        words = text.lower().split(" ")
        counts = np.bincount([_bucket(w, WORDS) for w in words], minlength=WORDS)
        row[PATH + LAST : -MEASURES] = counts / len(words)
        row[-MEASURES:] = np.log1p(len(words)) / 4, linked, text[-1] in ".!?…:;\"”»", len(path) / 8
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Two LSTMs, one from each end of the page, and a logistic output over both and the block itself."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        small = lambda *shape: (rng.standard_normal(shape) * 0.08).astype(np.float32)
        self.weights = {}
        for way in ("forward", "backward"):
            self.weights |= {f"{way}_in": small(INPUTS, 4 * HIDDEN), f"{way}_state": small(HIDDEN, 4 * HIDDEN)}
            self.weights[f"{way}_bias"] = np.repeat(np.array([0, 1, 0, 0], np.float32), HIDDEN)  # remember at first
        self.weights |= {"out_state": small(2 * HIDDEN), "out_in": np.zeros(INPUTS, np.float32), "out_bias": np.zeros(1, np.float32)}

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, list]:
        """States (time, page, hidden) of one LSTM and what its training needs. Padding leaves the state as it is."""
        steps, pages, _ = x.shape
        given = x @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        state = cell = np.zeros((pages, HIDDEN), np.float32)
        states, kept = np.zeros((steps, pages, HIDDEN), np.float32), []
        for t in range(steps) if way == "forward" else range(steps - 1, -1, -1):
            gates = given[t] + state @ self.weights[f"{way}_state"]
            let_in, forget, let_out = (_sigmoid(gates[:, i * HIDDEN : (i + 1) * HIDDEN]) for i in range(3))
            fresh = np.tanh(gates[:, 3 * HIDDEN :])
            on = mask[t][:, None]
            new_cell = np.where(on, forget * cell + let_in * fresh, cell)
            squashed = np.tanh(new_cell)
            new_state = np.where(on, let_out * squashed, state)
            kept.append((t, state, cell, let_in, forget, let_out, fresh, squashed))
            state, cell, states[t] = new_state, new_cell, new_state
        return states, kept

    def _learn(self, way: str, x: np.ndarray, mask: np.ndarray, kept: list, slopes: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one LSTM's weights by backpropagation through time."""
        given = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
        of_state = np.zeros_like(self.weights[f"{way}_state"])
        d_state = d_cell = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t, state, cell, let_in, forget, let_out, fresh, squashed in reversed(kept):
            on = mask[t][:, None]
            total = slopes[t] + d_state
            own = np.where(on, total, 0)
            cells = np.where(on, d_cell, 0) + own * let_out * (1 - squashed**2)
            gates = np.concatenate(
                [
                    cells * fresh * let_in * (1 - let_in), cells * cell * forget * (1 - forget),
                    own * squashed * let_out * (1 - let_out), cells * let_in * (1 - fresh**2),
                ],
                axis=1,
            )
            given[t] = gates
            of_state += state.T @ gates
            d_state = gates @ self.weights[f"{way}_state"].T + np.where(on, 0, total)
            d_cell = cells * forget + np.where(on, 0, d_cell)
        flat = given.reshape(-1, 4 * HIDDEN)
        return {f"{way}_in": x.reshape(-1, INPUTS).T @ flat, f"{way}_state": of_state, f"{way}_bias": flat.sum(axis=0)}

    def scores(self, pages: list[list[tuple]]) -> list[np.ndarray]:
        """The log odds of being main text for every block of every page."""
        out: list[np.ndarray] = [np.zeros(0, np.float32)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        while order:
            at_once = max(1, BLOCKS_AT_ONCE // len(pages[order[-1]]))
            group, order = order[-at_once:], order[:-at_once]
            for i, odds in zip(group, self._label([pages[i] for i in group]), strict=True):
                out[i] = odds
        return out

    def _label(self, pages: list[list[tuple]]) -> list[np.ndarray]:
        """The log odds for a few pages, without the records that training needs.

        Blocks are turned into features a part at a time, and only what the LSTMs
        take from them is kept. Both run at once, the second from the end of each page.
        """
        w, longest = self.weights, max(map(len, pages))
        taken = np.concatenate([w["forward_in"], w["backward_in"], w["out_in"][:, None]], axis=1)
        bias = np.concatenate([w["forward_bias"], w["backward_bias"], w["out_bias"]])
        # The three gates use the logistic function, which is a tanh of half the input.
        half = np.repeat(np.array([0.5, 0.5, 0.5, 1], np.float32), HIDDEN)
        gates, direct = np.zeros((longest, 2, len(pages), 4 * HIDDEN), np.float32), []
        for column, page in enumerate(pages):
            direct.append(np.zeros(len(page), np.float32))
            for at in range(0, len(page), FEATURES_AT_ONCE):
                given = features(page[at : at + FEATURES_AT_ONCE]) @ taken + bias
                end = at + len(given)
                gates[at:end, 0, column] = given[:, : 4 * HIDDEN] * half
                gates[len(page) - end : len(page) - at, 1, column] = given[::-1, 4 * HIDDEN : -1] * half
                direct[column][at:end] = given[:, -1]
        recurrent = np.stack([w["forward_state"], w["backward_state"]]) * half
        state = cell = np.zeros((2, len(pages), HIDDEN), np.float32)
        voted = np.zeros((longest, 2, len(pages)), np.float32)
        votes = w["out_state"].reshape(2, 1, HIDDEN)
        for t in range(longest):
            z = np.tanh(gates[t] + state @ recurrent)
            let_in, forget, let_out = (z[..., i * HIDDEN : (i + 1) * HIDDEN] * 0.5 + 0.5 for i in range(3))
            cell = forget * cell + let_in * z[..., 3 * HIDDEN :]
            state = let_out * np.tanh(cell)
            voted[t] = (state * votes).sum(axis=2)
        return [odds + voted[: len(odds), 0, c] + voted[: len(odds), 1, c][::-1] for c, odds in enumerate(direct)]

    def _forward(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, kept_ahead = self._run("forward", x, mask)
        back, kept_back = self._run("backward", x, mask)
        states = np.concatenate([ahead, back], axis=2)
        return states @ self.weights["out_state"] + x @ self.weights["out_in"] + self.weights["out_bias"], states, kept_ahead, kept_back

    def gradients(self, x: np.ndarray, mask: np.ndarray, main: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean log loss over the blocks, and its slope for each weight."""
        odds, states, kept_ahead, kept_back = self._forward(x, mask)
        chance = _sigmoid(odds)
        loss = -np.where(main, np.log(chance + 1e-9), np.log(1 - chance + 1e-9))[mask].mean()
        error = (np.where(mask, chance - main, 0) / mask.sum()).astype(np.float32)
        slopes = error[:, :, None] * self.weights["out_state"]
        found = self._learn("forward", x, mask, kept_ahead, slopes[:, :, :HIDDEN]) | self._learn("backward", x, mask, kept_back, slopes[:, :, HIDDEN:])
        found |= {"out_state": np.einsum("tp,tph->h", error, states), "out_in": np.einsum("tp,tpi->i", error, x), "out_bias": error.sum(keepdims=True)[0]}
        return float(loss), found

    def train(self, seed: int = 1, steps: int = STEPS) -> BlockLabeller:
        """Adam on pages composed for the purpose."""
        rng = np.random.default_rng(seed)
        examples = [(features(page), labels) for page, labels in (example_page(rng) for _ in range(PAGES))]
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            made = [examples[i] for i in rng.choice(PAGES, BATCH, replace=False)]
            x, mask = _padded([page for page, _ in made])
            main = np.zeros(mask.shape, bool)
            for column, (_, labels) in enumerate(made):
                main[: len(labels), column] = labels
            rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
            for k, slope in self.gradients(x, mask, main)[1].items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                self.weights[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
        return self


def example_page(rng: np.random.Generator) -> tuple[list[tuple], list[bool]]:
    """The blocks of a composed page, and which of them are main text."""
    page, main = sample_page(rng)
    found = blocks(page)
    return found, [text in main for _, text, _ in found]


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(len(p) for p in pages)
    x, mask = np.zeros((longest, len(pages), INPUTS), np.float32), np.zeros((longest, len(pages)), bool)
    for column, page in enumerate(pages):
        x[: len(page), column], mask[: len(page), column] = page, True
    return x, mask


@lru_cache(maxsize=1)
def trained_labeller() -> BlockLabeller:
    """The labeller, trained once per process with fixed seeds."""
    return BlockLabeller().train()


def main_texts(pages: list[str | None], labeller: BlockLabeller) -> list[str]:
    """The main text of each page: its main blocks joined by one space."""
    found = [blocks(page or "") for page in pages]
    scores = labeller.scores(found)
    return [" ".join(text for (_, text, _), s in zip(page, own, strict=True) if s > 0) for page, own in zip(found, scores, strict=True)]


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None = None, at_once: int = 64) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    ``text`` is the article without navigation, adverts, notices, forms and
    comments; ``n_chars`` counts its code points.

    NULL and empty html, and pages without main text, give an empty text.
    Repeated rows give equal results, rows without an id or url are extracted
    like any other, and an empty table gives no rows. Other columns are ignored.
    Pages of any length are read whole; time and memory grow with the length.
    """
    model = pages.sparkSession.sparkContext.broadcast(labeller or trained_labeller())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                part = batch.slice(at, at_once)
                texts = main_texts(part.column(2).to_pylist(), model.value)
                columns = [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {id_type}, url string, text string, n_chars long")

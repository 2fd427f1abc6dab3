"""Rejecting documents of low quality by an isolation forest over rule statistics.

Each text gets a handful of statistics that quality rules look at, such as how much of
it repeats. An isolation forest, fitted to documents labelled good, splits them at
random; texts that few splits set apart from the good ones are anomalous. How few is too
few is calibrated on labelled rows. The forest and the threshold are all that is sent to
the tasks, which judge every text in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewise.llm.arrow import map_texts
from gradewise.llm.words import Words, long_span_hashes, mix, per_text, window_hashes, windows_within, words_of

FIT_ROWS = 4000  # labelled rows of each quality that fitting reads, at most
TREES = 128
SAMPLE = 256  # rows a tree is grown from
DEPTH = 8
GOOD_WEIGHT = 10  # losing a share of the good texts weighs as much as keeping ten times that of the bad

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_EXTRA = ("capitals", "letters", "marks", "n_lines")


def _flags(characters: bytes) -> np.ndarray:
    out = np.zeros(256, bool)
    out[[*characters]] = True
    return out


_SYMBOLS = _flags(b"#*$%&|<>")
_MARKS = _flags(b"!?=_~^{}[]\\/@+")
_CAPITALS = _flags(bytes(range(ord("A"), ord("Z") + 1)))
_LETTERS = _CAPITALS | _flags(bytes(range(ord("a"), ord("z") + 1)))
# Bytes that begin a code point of a word: neither white space nor the rest of one.
_STARTS_LETTER = ~_flags(b" \t\n\v\f\r") & ((np.arange(256) & 0xC0) != 0x80)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, back, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[back] > 1


def text_statistics(w: Words) -> dict[str, np.ndarray]:
    """The statistics of each text of a block.

    ``n_dup_lines`` are lines with a word that equal an earlier line; ``n_repeat_words``
    are words in three-word windows that occur twice or more in the text.
    """
    edges = np.concatenate([[0], w.text_ends])
    doc = w.doc_of_word()
    own = mix(np.arange(w.n_docs, dtype=np.uint64))  # keeps equal keys of two texts apart

    windows = windows_within(w.first, 3)
    twice = windows[_repeated(window_hashes(w.hashes(), 3)[windows] ^ own[doc[windows]])]
    repeats = np.zeros(len(doc), bool)
    for i in range(3):
        repeats[twice + i] = True

    breaks = np.flatnonzero(w.data == ord("\n"))
    line_starts = np.sort(np.concatenate([edges[:-1], breaks + 1]), kind="stable")
    line_ends = np.sort(np.concatenate([edges[1:], breaks]), kind="stable")
    line_doc = np.repeat(np.arange(w.n_docs), per_text(w.data == ord("\n"), edges) + 1)
    filled = np.searchsorted(w.starts, line_ends) > np.searchsorted(w.starts, line_starts)
    line_doc = line_doc[filled]
    lines = long_span_hashes(w.data, line_starts[filled], line_ends[filled]) ^ own[line_doc]
    _, new = np.unique(lines, return_index=True)
    n_lines = np.bincount(line_doc, minlength=w.n_docs)
    return {
        "n_words": w.counts,
        "word_chars": per_text(_STARTS_LETTER[w.data], edges),
        "n_symbols": per_text(_SYMBOLS[w.data], edges),
        "n_dup_lines": n_lines - np.bincount(line_doc[new], minlength=w.n_docs),
        "n_repeat_words": per_text(repeats, w.first),
        "capitals": per_text(_CAPITALS[w.data], edges),
        "letters": per_text(_LETTERS[w.data], edges),
        "marks": per_text(_MARKS[w.data], edges),
        "n_lines": n_lines,
    }


def fails_base(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    """Texts under 50 words, or with over half of their words in repeated windows."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def rule_ratios(s: dict[str, np.ndarray]) -> np.ndarray:
    """What the forest splits: a row per text, a column per statistic.

    Rates are bent so that the level at which prose turns suspect lies half-way from 0 to
    1; without that, splits would go to the differences between kinds of junk.
    """
    words = np.maximum(s["n_words"], 1)
    bend = lambda rate, suspect: rate / (rate + suspect)
    return np.column_stack([
        bend(s["word_chars"] / words, 5.0),
        bend(s["n_symbols"] / words, 0.05),
        bend(s["marks"] / words, 0.05),
        bend(s["capitals"] / np.maximum(s["letters"], 1), 0.1),
        bend(s["n_dup_lines"] / np.maximum(s["n_lines"], 1), 0.3),
        bend(s["n_repeat_words"] / words, 0.3),
    ]).astype(np.float64)


def _average_path(n: np.ndarray | int) -> np.ndarray:
    """Mean depth of a random tree over ``n`` rows: what a leaf of ``n`` rows still adds."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / n, n - 1)


@dataclass
class IsolationForest:
    """Random trees in heap order; a node that is not split sends every row left."""

    feature: np.ndarray  # trees x inner nodes
    split: np.ndarray
    path: np.ndarray  # trees x leaves at full depth: splits to get there

    @classmethod
    def fit(cls, rows: np.ndarray, span: np.ndarray, seed: int = 0) -> IsolationForest:
        """Grow trees from ``rows``. Splits are drawn from the range of the rows in a node,
        at the outermost nodes stretched to ``span`` (lowest and highest value of each
        column), so that values no row has can be set apart too."""
        rng = np.random.default_rng(seed)
        inner = 2**DEPTH - 1
        feature = np.zeros((TREES, inner), np.int64)
        split = np.full((TREES, inner), np.inf)
        path = np.zeros((TREES, inner + 1))

        def grow(tree: int, node: int, depth: int, own: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
            wide = np.flatnonzero(high > low)
            if depth == DEPTH or len(own) <= 1 or not len(wide):
                first = (node + 1 << DEPTH - depth) - 1 - inner
                path[tree, first:first + 2 ** (DEPTH - depth)] = depth + _average_path(len(own))
                return
            f = rng.choice(wide)
            at = rng.uniform(low[f], high[f])
            feature[tree, node], split[tree, node] = f, at
            left = own[:, f] < at
            below, above = high.copy(), low.copy()
            below[f] = above[f] = at
            grow(tree, 2 * node + 1, depth + 1, own[left], low, below)
            grow(tree, 2 * node + 2, depth + 1, own[~left], above, high)

        for tree in range(TREES):
            sample = rows[rng.permutation(len(rows))[:SAMPLE]]
            grow(tree, 0, 0, sample, *span)
        return cls(feature, split, path)

    def path_lengths(self, rows: np.ndarray) -> np.ndarray:
        """Mean number of splits to set each row apart; anomalous rows need fewer."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[each, feature[node]] >= split[node])
            total += path[node - len(split)]
        return total / len(self.path)


@dataclass
class QualityModel:
    """A forest and the path length under which a text is rejected."""

    forest: IsolationForest | None = None
    shortest: float = 0.0

    def path_lengths(self, statistics: dict[str, np.ndarray]) -> np.ndarray:
        if self.forest is None:
            return np.full(len(statistics["n_words"]), np.inf)
        return self.forest.path_lengths(rule_ratios(statistics))


def calibrate(good: np.ndarray, bad: np.ndarray) -> float:
    """The path length that best parts labelled texts: the share of good ones below it,
    times ``GOOD_WEIGHT``, plus the share of bad ones above it is least."""
    if not len(good) or not len(bad):
        return 0.0
    values = np.unique(np.concatenate([good, bad]))
    cuts = np.concatenate([[0.0], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
    lost = np.searchsorted(np.sort(good), cuts) / len(good)
    left = 1 - np.searchsorted(np.sort(bad), cuts) / len(bad)
    return float(cuts[np.argmin(GOOD_WEIGHT * lost + left)])


def fit_quality_model(statistics: dict[str, np.ndarray], quality: np.ndarray) -> QualityModel:
    """Fit the forest to half of the good texts and calibrate on all other rows.

    Texts that fail the base rules take no part. Without any good text left the model
    rejects nothing.
    """
    used = ~fails_base(statistics["n_words"], statistics["n_repeat_words"])
    rows, quality = rule_ratios(statistics)[used], quality[used]
    good, bad = rows[quality == 1], rows[quality == 0]
    if not len(good):
        return QualityModel()
    forest = IsolationForest.fit(good[::2], (rows.min(axis=0), rows.max(axis=0)))
    return QualityModel(forest, calibrate(forest.path_lengths(good[1::2]), forest.path_lengths(bad)))


_STATISTICS = T.StructType([T.StructField(c, T.LongType()) for c in (*COUNTS, *_EXTRA)])
_VERDICT = T.StructType([
    *[T.StructField(c, T.LongType()) for c in COUNTS],
    T.StructField("base_failed", T.BooleanType()),
    T.StructField("kept", T.BooleanType()),
    T.StructField("path_length", T.DoubleType()),
])


def _statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    blocks = [text_statistics(w) for w in words_of(texts)]
    return {
        c: np.concatenate([b[c] for b in blocks]) if blocks else np.zeros(0, np.int64)
        for c in (*COUNTS, *_EXTRA)}


def train_quality_model(
    df: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> QualityModel:
    """Fit a model on at most ``fit_rows`` labelled documents of each quality (1 good, 0 bad).

    The sample is the same in every run; rows without a label, id or document are left out.
    """
    chosen = None
    for quality in (0, 1):
        some = (
            labels.filter((F.col(label_col) == quality) & F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_quality"))
            .orderBy(F.xxhash64("_id"), "_id").limit(fit_rows))
        chosen = some if chosen is None else chosen.union(some)

    @F.arrow_udf(_STATISTICS)
    def statistics(texts: pa.Array) -> pa.Array:
        made = _statistics(texts)
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in made.values()], list(made))

    rows = (
        df.select(F.col(id_col).alias("_doc"), F.col(text_col).cast("string").alias("_text"))
        .join(F.broadcast(chosen), F.col("_doc") == F.col("_id"))
        .select("_id", "_quality", statistics("_text").alias("_s")).select("_id", "_quality", "_s.*")
        .toPandas().sort_values("_id"))
    return fit_quality_model({c: rows[c].to_numpy() for c in (*COUNTS, *_EXTRA)}, rows["_quality"].to_numpy())


def _verdicts(texts: pa.Array, model: QualityModel) -> list[pa.Array]:
    """The fields of :func:`quality_verdict` for each text."""
    s = _statistics(texts)
    failed = fails_base(s["n_words"], s["n_repeat_words"])
    paths = model.path_lengths(s)
    counts = [pa.array(s[c], pa.int64()) for c in COUNTS]
    return [*counts, pa.array(failed), pa.array(~failed & (paths >= model.shortest)), pa.array(paths)]


def quality_verdict(text: Column, model: QualityModel) -> Column:
    """A struct of the counts, ``base_failed``, ``kept`` and ``path_length`` of a text.

    A text is kept if it passes the base rules and the forest needs long enough paths for
    it. A null text counts as empty and fails.
    """

    @F.arrow_udf(_VERDICT)
    def verdict(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(_verdicts(texts, model), _VERDICT.names)

    return verdict(text.cast("string"))


def judge_quality(
    df: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The verdict on every row, with the columns of :func:`quality_verdict` beside the id.

    Repeated rows and null ids are judged like any other; other columns are ignored.
    """
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in _VERDICT)
    return map_texts(df, id_col, text_col, columns, lambda ids, texts: iter([[ids, *_verdicts(texts, model)]]))


def keep_good(df: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``df`` whose text is kept, unchanged."""
    judged = df.select(F.struct("*").alias("_row"), quality_verdict(F.col(text_col), model).alias("_verdict"))
    return judged.filter("_verdict.kept").select("_row.*")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every document, by a model fitted to the labelled ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return judge_quality(documents, train_quality_model(documents, labels))

"""How likely a text is, by a neural language model learned from the corpus.

The model is log-bilinear: the words before a token, each with its own vector and weighted by
its distance, add up to a prediction, and the scalar product with a token's vector says how well
it follows. It learns by noise-contrastive estimation, telling the corpus's words from words
drawn at random, so that nothing is normalised in training. Scores are normalised: one matrix
product gives a batch of tokens their chances against the whole vocabulary.

The vocabulary has the most frequent words and, for all others, classes of words with the same
ending. Inside a class a word's chance is its share of the class's tokens. Word counts cover the
whole corpus: texts are turned into word numbers in chunks, every word of a chunk is counted
across chunks by a shuffle, and its count comes back to the chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gradewise import session
from gradewise.llm.words import Words, mix, words_of

FREQUENT = 128  # words with a vector of their own, the end of a text among them
ENDINGS = 256  # classes of other words
CONTEXT = 3  # words that a prediction is made from
DIMENSIONS = 16
NOISE = 32  # random words that a batch is told from
BATCH = 2048
RATE = 0.1
ROUNDS = 4  # models learned side by side are averaged so often; each text is learned from once
CHUNK_TOKENS = 2_000_000
END = np.int64(-1)  # stands for the hash of the token that ends each text


def _tokens(w: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``hashes, endings, counts``: the tokens of a block of texts, and how many each text has."""
    data = np.concatenate([np.zeros(3, np.uint8), w.data]).astype(np.uint64)
    ending = np.zeros(len(w.starts), np.uint64)
    for i in range(3):
        at = w.ends - 1 - i
        ending = ending << np.uint64(8) | np.where(at >= w.starts, data[at + 3], 0).astype(np.uint64)
    places = np.arange(len(w.starts)) + w.doc_of_word()
    n = len(w.starts) + w.n_docs
    hashes, endings = np.full(n, END), np.zeros(n, np.int16)
    hashes[places] = w.hashes().view(np.int64)
    endings[places] = (mix(ending) % np.uint64(ENDINGS)).astype(np.int16)
    return hashes, endings, w.counts + 1


def _chunk_row(task: int, made: int, parts: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    ids, learned, hashes, endings, counts = zip(*parts)
    learned, counts = np.concatenate(learned), np.concatenate(counts)
    words, first, codes = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
    trained = np.bincount(codes[np.repeat(learned, counts)], minlength=len(words))
    documents = pa.StructArray.from_arrays(
        [pa.concat_arrays(ids), pa.array(learned), pa.array(counts)], fields=list(schema.field("documents").type.value_type))
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    # The codes' upper halves are small, which lets them be stored in little space.
    low, high = (codes & 0xFFFF).astype(np.uint16), (codes >> 16).astype(np.uint16)
    return pa.RecordBatch.from_arrays([
        pa.array([task << 24 | made]), pa.array([(task + made) % ROUNDS], pa.int32()), one(documents), one(pa.array(words)),
        one(pa.array(np.concatenate(endings)[first])), one(pa.array(trained)),
        pa.array([low.tobytes()]), pa.array([high.tobytes()])], schema=schema)


def _numbered_texts(df: DataFrame, learn_from: Column, id_col: str, text_col: str) -> DataFrame:
    """The texts as word numbers, in chunks of about :data:`CHUNK_TOKENS`."""
    document = T.StructType([
        T.StructField("id", df.schema[id_col].dataType), *T.StructType.fromDDL("learned boolean, n_tokens long")])
    schema = T.StructType([
        *T.StructType.fromDDL("chunk long, round int"), T.StructField("documents", T.ArrayType(document)),
        *T.StructType.fromDDL("words array<long>, endings array<short>, trained array<long>, low binary, high binary")])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        parts, size, made, arrow = [], 0, 0, None
        for batch in batches:
            ids, learned, texts = batch.columns
            if arrow is None:
                fields = pa.struct([("id", ids.type), ("learned", pa.bool_()), ("n_tokens", pa.int64())])
                arrow = pa.schema([
                    ("chunk", pa.int64()), ("round", pa.int32()), ("documents", pa.list_(fields)), ("words", pa.list_(pa.int64())),
                    ("endings", pa.list_(pa.int16())), ("trained", pa.list_(pa.int64())), ("low", pa.binary()), ("high", pa.binary())])
            learned = learned.to_numpy(zero_copy_only=False).astype(bool)
            for w in words_of(texts, lower=True):
                hashes, endings, counts = _tokens(w)
                own = slice(w.row0, w.row0 + w.n_docs)
                parts.append((ids[own], learned[own], hashes, endings, counts))
                size += len(hashes)
                if size >= CHUNK_TOKENS:
                    yield _chunk_row(task, made, parts, arrow)
                    parts, size, made = [], 0, made + 1
        if parts:
            yield _chunk_row(task, made, parts, arrow)

    return df.select(id_col, F.coalesce(learn_from, F.lit(False)), F.col(text_col).cast("string").alias("_text")).mapInArrow(
        number, schema)


@dataclass
class Vocabulary:
    """The model's words: the frequent ones by hash, then a class for each ending."""

    frequent: np.ndarray  # sorted hashes, that of a text's end among them
    counts: np.ndarray  # of each word or class, over the texts learned from
    mass: np.ndarray  # of each ending: counts of its words, each with one half more, and one half

    def numbers(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, at, len(self.frequent) + endings).astype(np.int32)

    @property
    def end(self) -> int:
        return int(np.searchsorted(self.frequent, END))


def contexts(numbers: np.ndarray, counts: np.ndarray, end: int) -> np.ndarray:
    """The words before each token, nearest first; before a text's first word stand ends."""
    place = np.arange(len(numbers)) - np.repeat(np.cumsum(counts) - counts, counts)
    out = np.full((len(numbers), CONTEXT), end, np.int32)
    for i in range(CONTEXT):
        out[i + 1:, i] = np.where(place[i + 1:] > i, numbers[:len(numbers) - i - 1], end)
    return out


def _added(ids: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The sum of the rows with each id."""
    return np.stack([np.bincount(ids, column, n) for column in rows.T], axis=1).astype(np.float32)


class BilinearModel:
    """Vectors of the words as context and as prediction, weights of the context's places, and
    how frequent each word is anyway. ``weights`` holds all of them in a row."""

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray | None = None) -> None:
        counts = vocabulary.counts + 0.5
        self.chance = counts / counts.sum()
        n = len(counts)
        if weights is None:
            draw = np.random.default_rng(1)
            weights = np.concatenate([
                draw.normal(0, 0.3, n * DIMENSIONS), np.zeros(n * DIMENSIONS), np.ones(CONTEXT * DIMENSIONS), np.log(self.chance)])
        self.weights = weights.astype(np.float32)
        cuts = np.cumsum([n * DIMENSIONS, n * DIMENSIONS, CONTEXT * DIMENSIONS])
        before, after, places, self.bias = np.split(self.weights, cuts)
        self.before, self.after = before.reshape(n, -1), after.reshape(n, -1)
        self.places = places.reshape(CONTEXT, -1)

    def predicted(self, context: np.ndarray) -> np.ndarray:
        return sum(self.before[context[:, i]] * self.places[i] for i in range(CONTEXT))

    def learn(self, context: np.ndarray, target: np.ndarray, draw: np.random.Generator) -> None:
        """Tell each batch of tokens from random words, and correct the vectors after each."""
        n, steps = len(self.chance), np.full_like(self.weights, 1e-3)
        noise_level = np.log(NOISE * self.chance).astype(np.float32)
        for begin in range(0, len(target), BATCH):
            c, t = context[begin:begin + BATCH], target[begin:begin + BATCH]
            noise = draw.choice(n, NOISE, p=self.chance)
            x, own, others = self.predicted(c), self.after[t], self.after[noise]
            missed = 1 / (1 + np.exp((x * own).sum(1) + self.bias[t] - noise_level[t]))
            fooled = 1 / (1 + np.exp(-(x @ others.T + (self.bias - noise_level)[noise])))
            to_x = missed[:, None] * own - fooled @ others
            after = _added(t, missed[:, None] * x, n) - _added(noise, fooled.T @ x, n)
            bias = np.bincount(t, missed, n) - np.bincount(noise, fooled.sum(0), n)
            before = sum(_added(c[:, i], to_x * self.places[i], n) for i in range(CONTEXT))
            places = np.stack([(self.before[c[:, i]] * to_x).sum(0) for i in range(CONTEXT)])
            change = np.concatenate([before.ravel(), after.ravel(), places.ravel(), bias]).astype(np.float32) / len(t)
            steps += change * change
            self.weights += RATE * change / np.sqrt(steps)

    def log_chances(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The normalised natural logarithm of each token's chance after its context."""
        out = np.empty(len(target))
        for begin in range(0, len(target), BATCH):
            t = target[begin:begin + BATCH]
            fit = self.predicted(context[begin:begin + BATCH]) @ self.after.T
            fit += self.bias
            own = fit[np.arange(len(t)), t]
            out[begin:begin + BATCH] = own - np.log(np.exp(fit, out=fit).sum(1))
        return out


def _codes(low: pa.Scalar, high: pa.Scalar) -> np.ndarray:
    low, high = (np.frombuffer(x.as_buffer(), np.uint16).astype(np.int32) for x in (low, high))
    return high << 16 | low


def _learned_weights(chunks: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Learn from all chunks, in rounds: in each, every task goes on from the last average."""
    weights = BilinearModel(vocabulary).weights
    for i in range(ROUNDS):

        def learn(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights, i: int = i) -> Iterator[pa.RecordBatch]:
            model, tokens = BilinearModel(vocabulary, weights), 0
            for batch in batches:
                for documents, words, endings, low, high in zip(*batch.columns):
                    documents = documents.values
                    counts, learned = (documents.field(f).to_numpy(zero_copy_only=False) for f in ("n_tokens", "learned"))
                    numbers = vocabulary.numbers(words.values.to_numpy(), endings.values.to_numpy())[_codes(low, high)]
                    kept = np.repeat(learned, counts)
                    numbers, counts = numbers[kept], counts[learned]
                    model.learn(contexts(numbers, counts, vocabulary.end), numbers, np.random.default_rng(i))
                    tokens += len(numbers)
            if tokens:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(len(model.weights))), pa.array(model.weights.astype(np.float64) * tokens),
                    pa.array(np.full(len(model.weights), tokens))], names=["at", "weight", "tokens"])

        learned = chunks.filter(F.col("round") == i).select("documents", "words", "endings", "low", "high").mapInArrow(
            learn, "at long, weight double, tokens long")
        rows = learned.groupBy("at").agg((F.sum("weight") / F.sum("tokens")).alias("weight")).collect()
        if rows:
            weights = np.empty(len(rows), np.float32)
            weights[[r["at"] for r in rows]] = [r["weight"] for r in rows]
    return weights


def score_texts(
    df: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The log10 probability of every text by a model of those for which ``learn_from`` holds.

    Returns ``id_col, learned, n_tokens, n_known, train_tokens, base_score, score``, a row per
    input row. Texts are lower-cased (A-Z) and split at white space; each has one more token
    for its end, so null and empty texts have one. ``n_known`` counts tokens that the texts
    learned from have too, ``train_tokens`` all tokens of these. ``base_score`` is the
    probability by word counts alone (each with one half more, and one half for unknown words),
    ``score`` by the neural model. With nothing to learn from, all words are equally likely.
    """
    spark = df.sparkSession
    path = session.fresh_dir(spark, "language_model")
    chunks = _numbered_texts(df, learn_from, id_col, text_col)
    chunks.write.partitionBy("round").parquet(f"{path}/chunks")
    chunks = spark.read.schema(chunks.schema).parquet(f"{path}/chunks")  # an empty table has no files to tell it

    of_word = Window.partitionBy("word")
    listed = chunks.select("chunk", F.inline(F.arrays_zip("words", "endings", "trained"))).toDF("chunk", "word", "ending", "n")
    listed.select(
        "chunk", "word", "ending", F.sum("n").over(of_word).alias("n"),
        (F.min("chunk").over(of_word) == F.col("chunk")).alias("is_first")).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")

    words = counts.filter("is_first AND n > 0")
    top = words.filter(F.col("word") != int(END)).orderBy(F.desc("n"), "word").limit(FREQUENT - 1).collect()
    by_ending = words.filter(F.col("word") != int(END)).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("n_words")).collect()
    n_ends = words.filter(F.col("word") == int(END)).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    order = sorted([(int(END), n_ends), *[(r["word"], r["n"]) for r in top]])
    rest, mass = np.zeros(ENDINGS, np.int64), np.full(ENDINGS, 0.5)
    for r in by_ending:
        rest[r["ending"]] += r["n"]
        mass[r["ending"]] += r["n"] + r["n_words"] / 2
    for r in top:
        rest[r["ending"]] -= r["n"]
        mass[r["ending"]] -= r["n"] + 0.5
    vocabulary = Vocabulary(np.array([w for w, _ in order]), np.concatenate([[n for _, n in order], rest]), mass)
    n_words = sum(r["n_words"] for r in by_ending) + (n_ends > 0)
    n_tokens = n_ends + sum(r["n"] for r in by_ending)

    weights = _learned_weights(chunks, vocabulary)
    chance_unit = np.log10(n_tokens + 0.5 * (n_words + 1))

    def score(chunk: pa.Table, counts: pa.Table) -> pa.Table:
        model, counts = BilinearModel(vocabulary, weights), counts.sort_by("word")
        n, endings = counts["n"].to_numpy(), counts["ending"].to_numpy()
        numbers = vocabulary.numbers(counts["word"].to_numpy(), endings)
        alone = np.log10(n + 0.5)
        in_class = np.where(numbers < len(vocabulary.frequent), 0, alone - np.log10(vocabulary.mass[endings]))
        codes = _codes(chunk["low"][0], chunk["high"][0])
        documents = chunk["documents"].combine_chunks().flatten()
        ids, learned, sizes = documents.flatten()
        sizes = sizes.to_numpy()
        first = np.cumsum(sizes) - sizes
        tokens = numbers[codes]
        neural = model.log_chances(contexts(tokens, sizes, vocabulary.end), tokens) / np.log(10)
        total = lambda values: np.add.reduceat(values, first)
        return pa.table(
            [ids, learned, pa.array(sizes), pa.array(total((n > 0).astype(np.int64)[codes])),
             pa.array(np.full(len(sizes), n_tokens)), pa.array(total(alone[codes]) - sizes * chance_unit),
             pa.array(total(neural + in_class[codes]))],
            names=["id", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = T.StructType([
        T.StructField("id", df.schema[id_col].dataType),
        *T.StructType.fromDDL("learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")])
    texts = chunks.select("chunk", "documents", "low", "high")
    return texts.groupBy("chunk").cogroup(counts.select("chunk", "word", "ending", "n").groupBy("chunk")).applyInArrow(
        score, schema).withColumnRenamed("id", id_col)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability by a model of four fifths of them, chosen by checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scored = score_texts(documents, ~F.coalesce(held_out, F.lit(False)))
    return scored.select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

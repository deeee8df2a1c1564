"""Log-probabilities of documents under a log-bilinear neural language model.

The most frequent words are classes of their own; all others fall into classes by
their ending. The network predicts the next class from the classes of the two words
before it, normalised over all classes by matrix products. A word within a class of
rarer words gets its smoothed share of that class, so the probabilities of all words
sum to one. Word counts come from every training document, and so does the training:
each task passes over its documents by noise-contrastive estimation, and the tasks'
parameters are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.labels import fold
from hearth.llm.tables import documents, written
from hearth.llm.words import chunks, hash_words, mix

HEAD_WORDS = 447
#: Classes of rarer words by their ending; the class is kept in a word code's lowest bits.
TAIL_CLASSES = 64
CLASSES = HEAD_WORDS + 1 + TAIL_CLASSES
#: The code of the end of a text, which is a class of its own, as is a text's beginning.
END_CODE = np.uint64(TAIL_CLASSES - 1)
END_CLASS, BEGIN_CLASS = HEAD_WORDS, CLASSES
#: Every task holds the counts of words with at least this share of all tokens (so at most
#: two million of them); counts of rarer words are joined.
KNOWN_SHARE = 1 / 2_000_000
#: Sum of squared slopes that a parameter starts from; it keeps the first steps short.
CAUTION = 10.0
WIDTH, NOISE, BATCH, STEP = 16, 32, 256, 0.15
#: Tokens that one task learns from in a row, and how often all shards are gone through.
SHARD_TOKENS, ROUNDS = 4_000_000, 2
TEST_FOLD = 1


def encode_texts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Codes of all tokens, an end after each text: first row, codes, where each text begins."""
    for first, _, data, starts in chunks(texts):
        words, text_words, endings = hash_words(data, starts)
        tails = mix(endings.astype(np.uint64)) & np.uint64(TAIL_CLASSES - 1)
        codes = (words & ~np.uint64(TAIL_CLASSES - 1)) | tails
        yield first, np.insert(codes, text_words[1:], END_CODE), text_words + np.arange(len(text_words))


@dataclass(frozen=True)
class Vocabulary:
    """Codes, counts and classes of frequent words, found through the codes' first bits."""

    codes: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    shift: int
    slots: np.ndarray
    longest: int

    @classmethod
    def build(cls, codes: np.ndarray, counts: np.ndarray, heads: np.ndarray) -> Vocabulary:
        order = np.argsort(codes)
        codes, counts = codes[order], counts[order]
        classes = HEAD_WORDS + 1 + (codes & np.uint64(TAIL_CLASSES - 1)).astype(np.int64)
        classes[np.searchsorted(codes, heads)] = np.arange(len(heads))
        classes[codes == END_CODE] = END_CLASS
        bits = max(4, int(len(codes)).bit_length() + 1)
        slots = np.searchsorted(codes >> np.uint64(64 - bits), np.arange((1 << bits) + 1))
        return cls(np.append(codes, ~np.uint64(0)), np.append(counts, 0), np.append(classes, 0),
                   64 - bits, slots, int(np.diff(slots).max(initial=0)))

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (0: not among the frequent words) and class of each code."""
        place = self.slots[(codes >> np.uint64(self.shift)).astype(np.int64)]
        missing = np.flatnonzero(self.codes[place] != codes)
        for _ in range(self.longest):
            place[missing] = np.minimum(place[missing] + 1, len(self.codes) - 1)
            missing = missing[self.codes[place[missing]] != codes[missing]]
        counts, classes = self.counts[place], self.classes[place]
        counts[missing] = 0
        classes[missing] = HEAD_WORDS + 1 + (
            codes[missing] & np.uint64(TAIL_CLASSES - 1)).astype(np.int64)
        return counts, classes


def contexts(classes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two tokens before each token; texts begin anew."""
    padded = np.concatenate([[BEGIN_CLASS, BEGIN_CLASS], classes])
    one, two = padded[1:-1].copy(), padded[:-2].copy()
    one[begins[:-1]] = two[begins[:-1]] = BEGIN_CLASS
    second = begins[:-1] + 1
    two[second[second < begins[1:]]] = BEGIN_CLASS
    return one, two


def split_parameters(flat: np.ndarray) -> tuple[np.ndarray, ...]:
    """Views of the flat array: maps of both context places, class vectors, class biases."""
    before = (CLASSES + 1) * WIDTH
    *tables, bias = np.split(flat, [before, 2 * before, 2 * before + CLASSES * WIDTH])
    return *(table.reshape(-1, WIDTH) for table in tables), bias


class LogBilinear:
    """The network; all its parameters live in one flat array."""

    def __init__(self, flat: np.ndarray) -> None:
        self.flat = flat.astype(np.float32)
        self.one, self.two, self.out, self.bias = split_parameters(self.flat)

    @classmethod
    def fresh(cls, shares: np.ndarray) -> LogBilinear:
        flat = np.random.default_rng(7).normal(0, 0.1, (3 * CLASSES + 2) * WIDTH)
        return cls(np.concatenate([flat, np.log(shares)]))

    def train(self, classes: np.ndarray, begins: np.ndarray, noise: np.ndarray,
              past: np.ndarray, rng: np.random.Generator) -> None:
        """One pass of noise-contrastive estimation over the tokens.

        Each parameter's steps shrink with ``past``, its sum of squared slopes.
        """
        one, two = contexts(classes, begins)
        odds, steps = np.log(NOISE * noise).astype(np.float32), np.cumsum(noise)
        cells = split_parameters(np.arange(len(self.flat)))
        for a in range(0, len(classes), BATCH):
            first, second, seen = one[a:a + BATCH], two[a:a + BATCH], classes[a:a + BATCH]
            drawn = np.minimum(np.searchsorted(steps, rng.random(NOISE)), CLASSES - 1)
            state = self.one[first] + self.two[second]
            real, false = self.out[seen], self.out[drawn]
            right = np.einsum("ij,ij->i", state, real) + self.bias[seen] - odds[seen]
            wrong = state @ false.T + (self.bias[drawn] - odds[drawn])
            right = 1 / (1 + np.exp(np.minimum(right, 30)))
            wrong = -1 / (1 + np.exp(np.minimum(-wrong, 30)))
            back = (right[:, None] * real + wrong @ false).ravel()
            places = [cells[0][first], cells[1][second], cells[2][seen], cells[2][drawn],
                      cells[3][seen], cells[3][drawn]]
            slopes = [back, back, right[:, None] * state, wrong.T @ state, right, wrong.sum(axis=0)]
            slope = np.bincount(np.concatenate([x.ravel() for x in places]),
                                np.concatenate([x.ravel() for x in slopes]),
                                len(self.flat)).astype(np.float32)
            past += slope * slope
            self.flat += STEP * slope / np.sqrt(past)

    def log_norms(self, keys: np.ndarray) -> np.ndarray:
        """Log of the sum over all classes for each pair of context classes."""
        found = np.empty(len(keys), np.float32)
        for a in range(0, len(keys), 4096):
            one, two = np.divmod(keys[a:a + 4096], CLASSES + 1)
            scores = (self.one[one] + self.two[two]) @ self.out.T + self.bias
            top = scores.max(axis=1)
            found[a:a + 4096] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
        return found

    def log_probabilities(self, classes: np.ndarray, begins: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Natural logs per token; ``norms`` remembers the norm of every context met so far."""
        one, two = contexts(classes, begins)
        keys = one * (CLASSES + 1) + two
        fresh = np.unique(keys[np.isnan(norms[keys])])
        norms[fresh] = self.log_norms(fresh)
        state = self.one[one] + self.two[two]
        return np.einsum("ij,ij->i", state, self.out[classes]) + self.bias[classes] - norms[keys]


def count_words(docs: DataFrame) -> DataFrame:
    """How often each token (``word``: its code) occurs in the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes, _ in encode_texts(batch.column(0)):
                words, n = np.unique(codes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)],
                                                 names=["word", "n"])

    return (docs.select("text").mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def training_shards(docs: DataFrame, words: Vocabulary, tokens: int) -> DataFrame:
    """The classes of every text as 16-bit numbers, dealt to shards of about SHARD_TOKENS tokens.

    A text's shard and place follow from its id and words, not from where it lies.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, codes, begins in encode_texts(batch.column(1)):
                classes = words.find(codes)[1].astype(np.uint16)
                texts = [classes[a:b].tobytes() for a, b in zip(begins, begins[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(texts, pa.binary())],
                                                 names=["doc_id", "classes"])

    order = F.xxhash64("doc_id", "classes")
    shards = tokens // SHARD_TOKENS + 1
    return written(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, classes binary")
        .select(F.pmod(order, F.lit(shards)).alias("shard"), order.alias("place"), "classes")
        .repartitionByRange(shards, "shard").sortWithinPartitions("shard", "place"), "training_shards")


def train_model(docs: DataFrame, words: Vocabulary, shares: np.ndarray, tokens: int) -> LogBilinear:
    """Pass over all documents in several rounds.

    In each round every shard learns from the same start, and the results are averaged by
    their tokens. So what is learnt depends on the texts alone, not on the number of tasks.
    """
    shards = training_shards(docs, words, tokens).select("shard", "classes")
    noise = shares / shares.sum()
    flat = LogBilinear.fresh(shares).flat
    state = np.concatenate([flat, np.full(len(flat), CAUTION)]).astype(float)
    for round_number in range(ROUNDS):
        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = state,
                  seed: int = round_number) -> Iterator[pa.RecordBatch]:
            total, weight, shard = np.zeros(len(start)), 0, None
            own, past, seen, rng = None, None, 0, None

            def learnt() -> np.ndarray:
                return seen * np.concatenate([own.flat, past]).astype(float) if seen else 0.0

            for batch in batches:
                numbers = batch.column(0).to_numpy()
                for rows in np.split(np.arange(len(numbers)), np.flatnonzero(np.diff(numbers)) + 1):
                    if not len(rows):
                        continue
                    if numbers[rows[0]] != shard:
                        total, weight, shard, seen = total + learnt(), weight + seen, numbers[rows[0]], 0
                        own, past = LogBilinear(start[:len(start) // 2]), start[len(start) // 2:].astype(np.float32)
                        rng = np.random.default_rng([seed, shard])
                    texts = batch.column(1).slice(rows[0], len(rows)).to_pylist()
                    classes = np.frombuffer(b"".join(texts), np.uint16).astype(np.int64)
                    own.train(classes, np.cumsum([0, *[len(t) // 2 for t in texts]]), noise, past, rng)
                    seen += len(classes)
            total, weight = total + learnt(), weight + seen
            if weight:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(start))), pa.array(total), pa.array(np.full(len(start), weight))],
                    names=["place", "value", "tokens"])

        mean = (shards.mapInArrow(learn, "place long, value double, tokens long")
                .groupBy("place").agg((F.sum("value") / F.sum("tokens")).alias("value")).toArrow())
        state = state.copy()
        state[mean["place"].to_numpy()] = mean["value"].to_numpy()
    return LogBilinear(state[:len(flat)])


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every text of ``docs`` with a model learnt from all of ``training``.

    Returns doc_id, n_tokens (words and one end), n_known (tokens that the training
    texts hold), train_tokens, base_score (log10 under smoothed word counts alone)
    and score (log10 under the neural model). A null text is empty and holds its end
    only; repeated rows are scored each; other columns are ignored.
    """
    counts = written(count_words(training), "word_counts")
    tail = F.col("word").bitwiseAND(F.lit(TAIL_CLASSES - 1))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.filter(F.col("n") >= max(1, total * KNOWN_SHARE))
    heads = (frequent.filter(F.col("word") != int(END_CODE)).orderBy(F.desc("n"), "word")
             .limit(HEAD_WORDS).select("word", "n").toArrow())
    known = frequent.toArrow()
    classes = (counts.groupBy(tail.alias("tail"))
               .agg(F.sum("n").alias("n"), F.count("*").alias("v")).toArrow())

    def as_codes(table: pa.Table) -> np.ndarray:
        return table["word"].to_numpy().astype(np.int64).view(np.uint64)

    words = Vocabulary.build(as_codes(known), known["n"].to_numpy(), as_codes(heads))

    mass, kinds = np.zeros(TAIL_CLASSES), np.ones(TAIL_CLASSES)
    mass[classes["tail"].to_numpy()] = classes["n"].to_numpy()
    kinds[classes["tail"].to_numpy()] += classes["v"].to_numpy()
    alone = np.append(as_codes(heads), END_CODE)
    times = np.append(heads["n"].to_numpy(), words.find(alone[-1:])[0])
    np.subtract.at(mass, (alone & np.uint64(TAIL_CLASSES - 1)).astype(int), times)
    np.subtract.at(kinds, (alone & np.uint64(TAIL_CLASSES - 1)).astype(int), times > 0)
    within = mass + 0.5 * kinds
    shares = np.full(CLASSES, 0.5)
    shares[:len(heads)] += heads["n"].to_numpy()
    shares[END_CLASS] += times[-1]
    shares[HEAD_WORDS + 1:] = within
    model = train_model(training, words, shares / shares.sum(), total)
    whole = total + 0.5 * (distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        norms = np.full((CLASSES + 1) ** 2, np.nan, np.float32)
        for batch in batches:
            for first, codes, begins in encode_texts(batch.column(2)):
                found, kind = words.find(codes)
                logs = model.log_probabilities(kind, begins, norms) / np.log(10)
                here = found > 0
                inner = np.flatnonzero(here & (kind > END_CLASS))
                logs[inner] += np.log10((found[inner] + 0.5) / within[kind[inner] - END_CLASS - 1])
                base = np.where(here, np.log10((found + 0.5) / whole), 0.0)
                texts = len(begins) - 1
                # Each rare word once for every text, with the times it occurs there.
                rare = np.flatnonzero(~here)
                owner, rare = np.searchsorted(begins, rare, "right") - 1, codes[rare]
                order = np.lexsort((rare, owner))
                owner, rare = owner[order], rare[order]
                each = np.flatnonzero(np.append(True, (np.diff(owner) > 0) | (np.diff(rare) > 0))[:len(rare)])
                times = np.diff(each, append=len(rare))
                owner, rare = owner[each], rare[each]

                def column(per_text: np.ndarray) -> pa.Array:
                    return pa.array(np.append(per_text, np.zeros(len(rare), per_text.dtype)))

                rows = np.append(np.arange(texts), owner) + first
                word = np.append(np.zeros(texts, np.int64), rare.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(i).take(pa.array(rows)) for i in (0, 1)],
                     pa.array(word, mask=np.arange(len(word)) < texts),
                     pa.array(np.append(np.ones(texts, np.int64), times)), column(np.diff(begins)),
                     *[column(np.add.reduceat(x, begins[:-1])) for x in (here.astype(int), base, logs)]],
                    names=["row", "doc_id", "word", "times", "n_tokens", "n_known", "base_score", "score"])

    parts = written(docs.select(F.monotonically_increasing_id().alias("row"),
                                F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "row long, doc_id long, word long, times long, n_tokens long, n_known long,"
               " base_score double, score double"), "text_scores")
    smooth = F.coalesce("n", F.lit(0)) + 0.5
    share = smooth / F.element_at(F.array(*map(F.lit, within.tolist())), (tail + 1).cast("int"))
    rare = parts.filter("word is not null").select("row", "doc_id", "word", "times").join(
        counts, "word", "left").select(
        "row", "doc_id", F.lit(0).cast("long").alias("n_tokens"),
        F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0).alias("n_known"),
        (F.col("times") * F.log10(smooth / whole)).alias("base_score"),
        (F.col("times") * F.log10(share)).alias("score"))
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return (parts.filter("word is null").drop("word", "times").unionByName(rare).groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), *sums)
            .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                    "base_score", "score"))


def score_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; the texts of one fifth (``held_out``) are not learnt from."""
    docs = documents(spark, folder)
    held_out = fold("doc_id") == TEST_FOLD
    return score_texts(docs, docs.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""A hidden Markov language model, trained and applied over a whole corpus.

A latent state emits one of 4,096 symbols, and a symbol emits one of the words
that belong to it (by the word's fingerprint). States and symbols have tables of
fixed size whatever the corpus, while every distinct word keeps a probability of
its own from its count in the training documents:

    P(text) = P(symbols of the text) * product of P(word | its symbol)

The first factor is the scaled forward recursion over the states, the second
one needs word counts only. Texts are read once: a shuffle by word gives each
block of documents the counts of its words, and symbols and sums are stored.
Baum-Welch passes and scoring read that table. A pass adds up the expected
counts of each partition, which are small matrices.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from civicpulse.llm.blocks import QUESTIONS, answered, by_bucket, in_blocks, opened, pack_arrays, unpack_arrays
from civicpulse.llm.fingerprints import Stretches, spaced_words, word_bounds
from civicpulse.llm.names import reserving
from civicpulse.session import new_work_dir
from civicpulse.sources.tables import scan_table

STATES, SYMBOL_BITS, PASSES = 6, 12, 8
END_SYMBOL = 1 << SYMBOL_BITS
SYMBOLS = END_SYMBOL + 1
END_PRINT = np.uint64(0xE5D0F7E5D0F7E5D1)  # stands for the end token, which is no word
BATCH_TOKENS = 1 << 18
LONG_TEXT, PIECE = 2048, 512
ADDED_AT_ONCE = 64
BUCKET_BYTES = 24 << 20
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
ENCODED = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, symbols binary, new_symbols binary"


def is_held_out(doc_id: int | None) -> bool:
    """One document in five, by the CRC-32 of its id as text, is never learned from. A null id counts as empty text."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 5 == 1


def tokens_of(text: bytes | None) -> np.ndarray:
    """Fingerprints of a text's words in lower case, and of the end token."""
    spaced = spaced_words(text, LOWER)
    return np.append(Stretches(spaced).between(*word_bounds(spaced)), END_PRINT)


def symbols_of(prints: np.ndarray) -> np.ndarray:
    return np.where(prints == END_PRINT, END_SYMBOL, prints >> np.uint64(64 - SYMBOL_BITS)).astype(np.uint16)


def _totals(bucket: pa.Table) -> pa.Table:
    """For each word that a bucket was sent: its count in training, and whether this is the word's first mention."""
    order = np.argsort(bucket.column("block").to_numpy(), kind="stable")
    bucket = bucket.take(pa.array(order))
    sent = [unpack_arrays(x, np.uint64, np.int64) for x in bucket.column("body").to_pylist()]
    prints, counts = (np.concatenate([s[i] for s in sent]) for i in (0, 1))
    ranked = np.argsort(prints, kind="stable")
    head = np.flatnonzero(np.concatenate(([True], prints[ranked][1:] != prints[ranked][:-1])))
    sums = np.add.reduceat(counts[ranked], head)
    total = np.empty(len(prints), np.int64)
    total[ranked] = np.repeat(sums, np.diff(np.append(head, len(prints))))
    first = np.zeros(len(prints), np.uint8)
    first[ranked[head]] = sums > 0
    cuts = np.cumsum([len(s[0]) for s in sent])[:-1]
    return pa.table({"block": bucket.column("block"), "bucket": bucket.column("bucket"), "body": pa.array(
        [pack_arrays(t, f) for t, f in zip(np.split(total, cuts), np.split(first, cuts), strict=True)], pa.binary())})


def encode_corpus(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document as symbols, with the sum over its tokens of log10(count in training + 0.5).

    ``new_symbols`` holds the symbols of the training words that are counted
    with this document, so that the column lists every distinct word once.
    """
    blocks = in_blocks(docs, id_col, text_col)
    n_buckets = blocks.buckets(BUCKET_BYTES)

    def ask(key, block):
        _, ids, texts = opened(block)
        tokens = [tokens_of(t) for t in texts]
        words, place = np.unique(np.concatenate(tokens), return_inverse=True)
        learned = np.repeat([not is_held_out(i) for i in ids], [len(t) for t in tokens])
        counts = np.bincount(place[learned], minlength=len(words))
        order, first = by_bucket(words, n_buckets)
        cuts = [(b, order[first[b]:first[b + 1]]) for b in range(n_buckets) if first[b] < first[b + 1]]
        return pa.table({"block": pa.array([key[0].as_py()] * len(cuts), pa.int32()), "bucket": pa.array([b for b, _ in cuts], pa.int32()),
                         "body": pa.array([pack_arrays(words[c], counts[c]) for _, c in cuts], pa.binary())})

    def encode(block, answers):
        _, ids, texts = opened(block)
        tokens = [tokens_of(t) for t in texts]
        words, start, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *tokens]), return_index=True, return_inverse=True)
        order, first = by_bucket(words, n_buckets)
        counts, new = np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        for bucket, body in zip(answers.column("bucket").to_pylist(), answers.column("body").to_pylist(), strict=True):
            at = order[first[bucket]:first[bucket + 1]]
            counts[at], new[at] = unpack_arrays(body, np.int64, np.uint8)
        logs, rows, at = np.log10(counts + 0.5), [], 0
        firsts = np.sort(start[new])
        every = np.concatenate([np.zeros(0, np.uint64), *tokens])
        for doc_id, t in zip(ids, tokens, strict=True):
            own = place[at:at + len(t)]
            mine = firsts[np.searchsorted(firsts, at):np.searchsorted(firsts, at + len(t))]
            rows.append((doc_id, is_held_out(doc_id), len(t), int((counts[own] > 0).sum()), float(logs[own].sum()),
                         symbols_of(t).tobytes(), symbols_of(every[mine]).tobytes()))
            at += len(t)
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.binary()]
        names = [c.split()[0] for c in ENCODED.split(", ")]
        return pa.table({n: pa.array([r[i] for r in rows], k) for i, (n, k) in enumerate(zip(names, kinds, strict=True))})

    counted = answered(blocks.grouped().applyInArrow(ask, QUESTIONS), _totals)
    return blocks.grouped().cogroup(counted.groupBy("block")).applyInArrow(encode, ENCODED)


class Model:
    """Start, transition and emission probabilities."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def untrained(cls, weights: np.ndarray, seed: int = 7) -> Model:
        """States that mostly stay, and emit symbols near their corpus shares but each a little differently."""
        noise = np.random.default_rng(seed).gamma(4.0, 0.25, (STATES, SYMBOLS))
        emit = noise * (weights + 0.1)
        move = np.full((STATES, STATES), 0.02 / (STATES - 1))
        np.fill_diagonal(move, 0.98)
        return cls(np.full(STATES, 1 / STATES), move, emit / emit.sum(axis=1, keepdims=True))

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Model:
        start, move, emit = counts[:STATES], counts[STATES:STATES * (STATES + 1)].reshape(STATES, STATES), counts[STATES * (STATES + 1):].reshape(STATES, SYMBOLS)
        share = emit.sum(axis=0) / max(emit.sum(), 1)
        normal = lambda x: x / x.sum(axis=-1, keepdims=True)
        return cls(normal(start + 1), normal(move + 1), normal(emit + share * 50 + 1e-3))


def _padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences, longest first, as columns of one matrix, and how many are still running at each step."""
    lengths = np.array([len(s) for s in sequences])
    matrix = np.zeros((lengths[0], len(sequences)), np.int64)
    for column, s in enumerate(sequences):
        matrix[:len(s), column] = s
    return matrix, np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")


def log_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """log10 P(symbols) of each sequence by the scaled forward recursion; sequences are longest first."""
    symbols, running = _padded(sequences)
    emit, out = np.ascontiguousarray(model.emit.T), np.zeros(len(sequences))
    state = np.repeat(model.start[None], len(sequences), axis=0)
    for step, n in enumerate(running):
        state = (state if step == 0 else state[:n] @ model.move) * emit[symbols[step, :n]]
        scale = state.sum(axis=1)
        out[:n] += np.log10(scale)
        state /= scale[:, None]
    return out


def expected_counts(model: Model, sequences: list[np.ndarray], entering: np.ndarray | None = None, onward: np.ndarray | None = None) -> np.ndarray:
    """Expected starts, transitions and emissions of the sequences (longest first), in one vector.

    A sequence may be a piece of a text. ``entering`` then holds the state shares that
    the text before it leads to, and ``onward`` how well each next state explains the
    text after it, zero where there is none. Starts are then not counted.
    """
    symbols, running = _padded(sequences)
    emit = np.ascontiguousarray(model.emit.T)
    forward, scales = np.zeros((*symbols.shape, STATES)), np.ones(symbols.shape)
    for step, n in enumerate(running):
        state = forward[step - 1, :n] @ model.move if step else np.repeat(model.start[None], n, axis=0) if entering is None else entering
        state = state * emit[symbols[step, :n]]
        scales[step, :n] = state.sum(axis=1)
        forward[step, :n] = state / scales[step, :n, None]
    moves, backward = np.zeros((STATES, STATES)), np.ones((len(sequences), STATES))
    if onward is not None:
        goes_on = onward.any(axis=1)
        last = forward[np.array([len(s) for s in sequences]) - 1, np.arange(len(sequences))][goes_on]
        seen = onward[goes_on] / (last @ model.move * onward[goes_on]).sum(axis=1, keepdims=True)
        moves += last.T @ seen
        backward[goes_on] = seen @ model.move.T
    for step in range(len(running) - 1, 0, -1):
        n = running[step]
        seen = backward[:n] * emit[symbols[step, :n]] / scales[step, :n, None]
        moves += forward[step - 1, :n].T @ seen
        forward[step, :n] *= backward[:n]
        backward[:n] = seen @ model.move.T
    forward[0] *= backward
    flat = symbols.ravel()
    emissions = np.stack([np.bincount(flat, forward[:, :, k].ravel(), SYMBOLS) for k in range(STATES)])
    starts = forward[0].sum(axis=0) if entering is None else np.zeros(STATES)
    return np.concatenate([starts, (moves * model.move).ravel(), emissions.ravel()])


def _passages(model: Model, pieces: list[np.ndarray]) -> np.ndarray:
    """For each piece (longest first) a matrix: how it takes the state shares before it to those after it, up to a factor."""
    symbols, running = _padded(pieces)
    emit = np.ascontiguousarray(model.emit.T)
    out = np.repeat(np.eye(STATES)[None], len(pieces), axis=0)
    for step, n in enumerate(running):
        taken = ((out[:n] * emit[symbols[step, :n], None]).reshape(-1, STATES) @ model.move).reshape(n, STATES, STATES)
        out[:n] = taken / taken.sum(axis=(1, 2), keepdims=True)
    return out


def counts_of_texts(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Expected counts of whole texts of any length.

    Steps along a text can't run side by side, so a few very long texts would take
    most of the time. They are cut into pieces that can. Each piece is first summed
    up as a matrix; chained, these give the exact states at every cut.
    """
    total = np.zeros(STATES * (STATES + 1) + STATES * SYMBOLS)
    short = [t for t in texts if len(t) <= LONG_TEXT]
    for some in _batches(short):
        total += expected_counts(model, [short[i] for i in some])
    cut = [[t[i:i + PIECE] for i in range(0, len(t), PIECE)] for t in texts if len(t) > LONG_TEXT]
    pieces = [p for parts in cut for p in parts]
    passages, entering, onward = np.empty((len(pieces), STATES, STATES)), np.empty((len(pieces), STATES)), np.zeros((len(pieces), STATES))
    for some in _batches(pieces):
        passages[some] = _passages(model, [pieces[i] for i in some])
    at = 0
    for parts in cut:
        state, after = model.start, np.ones(STATES)
        for i in range(at, at + len(parts)):
            entering[i] = state / state.sum()
            state = entering[i] @ passages[i]
        for i in range(at + len(parts) - 1, at, -1):
            after = passages[i] @ after
            after = onward[i - 1] = after / after.sum()
        total[:STATES] += (starts := model.start * (passages[at] @ after)) / starts.sum()
        at += len(parts)
    for some in _batches(pieces):
        total += expected_counts(model, [pieces[i] for i in some], entering[some], onward[some])
    return total


def _batches(sequences: list[np.ndarray]):
    """Sequences by length, longest first, in batches whose matrices stay small."""
    order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
    at = 0
    while at < len(order):
        width = max(1, BATCH_TOKENS // len(sequences[order[at]]))
        yield order[at:at + width]
        at += width


def train(encoded: DataFrame, passes: int = PASSES) -> Model:
    """Baum-Welch over the whole texts of all training documents."""
    learned = encoded.where("not held_out").select("symbols")

    def summed(batches, model=None):
        total = np.zeros(STATES * (STATES + 1) + STATES * SYMBOLS)
        for batch in batches:
            texts = [np.frombuffer(s.as_py(), np.uint16) for s in batch.column(0)]
            if model is None:
                total[-SYMBOLS:] += np.bincount(np.concatenate([np.zeros(0, np.uint16), *texts]), minlength=SYMBOLS)
                continue
            total += counts_of_texts(model, texts)
        yield pa.RecordBatch.from_pydict({"part": pa.array([0], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

    last_part = learned.select(F.spark_partition_id().alias("part")).agg(F.max("part")).first()[0] or 0

    def gathered(step) -> np.ndarray:
        """The sum over partitions, added up by about 64 at a time until at most 64 vectors are left to collect."""
        def add(table):
            return pa.table({"part": table.column("part").slice(0, 1), "counts": pa.array(
                [sum(np.frombuffer(c.as_py()) for c in table.column("counts")).tobytes()], pa.binary())})

        kind = "part int, counts binary"
        parts, left = learned.mapInArrow(step, kind).select(F.spark_partition_id().alias("part"), "counts"), last_part + 1
        while left > ADDED_AT_ONCE:
            left = -(-left // ADDED_AT_ONCE)
            parts = parts.withColumn("part", F.pmod("part", F.lit(left))).groupBy("part").applyInArrow(add, kind)
        return sum((np.frombuffer(r.counts) for r in parts.collect()), np.zeros(STATES * (STATES + 1) + STATES * SYMBOLS))

    model = Model.untrained(gathered(summed)[-SYMBOLS:])
    for _ in range(passes):
        model = Model.from_counts(gathered(lambda batches, model=model: summed(batches, model)))
    return model


def word_shares(encoded: DataFrame) -> tuple[int, int, np.ndarray]:
    """Training tokens, distinct training words, and for each symbol the log10 of what its words' counts are divided by."""
    def counted(column: str, rows: DataFrame) -> np.ndarray:
        def count(batches):
            total = np.zeros(SYMBOLS, np.int64)
            for batch in batches:
                total += np.bincount(np.concatenate([np.zeros(0, np.uint16), *(np.frombuffer(s.as_py(), np.uint16) for s in batch.column(0))]), minlength=SYMBOLS)
            yield pa.RecordBatch.from_pydict({"symbol": pa.array(np.arange(SYMBOLS), pa.int32()), "n": pa.array(total, pa.int64())})

        out = np.zeros(SYMBOLS, np.int64)
        for r in rows.select(column).mapInArrow(count, "symbol int, n long").groupBy("symbol").agg(F.sum("n").alias("n")).collect():
            out[r.symbol] = r.n
        return out

    tokens, words = counted("symbols", encoded.where("not held_out")), counted("new_symbols", encoded)
    return int(tokens.sum()), int(words.sum()), np.log10(tokens + 0.5 * (words + 1))


@reserving("_id", "_block", "_packed_text")
def score_texts(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on four fifths of the documents and score all: log10 probabilities of whole texts.

    Returns the id, ``held_out``, ``n_tokens`` and ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` of single words with 0.5 added
    to each count, and the model's ``score``. ``folder`` must be new and shared;
    the encoded corpus is written there.

    Words are separated by ASCII white space and compared in ASCII lower case;
    an end token follows each text, so null and empty texts have one token. An
    empty table gives no rows.
    """
    encode_corpus(docs, id_col, text_col).write.parquet(folder)
    encoded = docs.sparkSession.read.parquet(folder)
    n_tokens, n_words, shares = word_shares(encoded)
    model = train(encoded)
    base = float(np.log10(n_tokens + 0.5 * (n_words + 1)))

    def scored(batches):
        for batch in batches:
            texts = [np.frombuffer(s.as_py(), np.uint16) for s in batch.column("symbols")]
            score = batch.column("log_counts").to_numpy() - np.array([shares[t].sum() for t in texts])
            for some in _batches(texts):
                score[some] += log_likelihoods(model, [texts[i] for i in some])
            lengths = batch.column("n_tokens").to_numpy()
            yield pa.RecordBatch.from_pydict({
                id_col: batch.column("doc_id"), "held_out": batch.column("held_out"), "n_tokens": batch.column("n_tokens"), "n_known": batch.column("n_known"),
                "train_tokens": pa.array([n_tokens] * len(texts), pa.int64()), "base_score": pa.array(batch.column("log_counts").to_numpy() - lengths * base), "score": pa.array(score)})

    return encoded.drop("new_symbols").mapInArrow(
        scored, f"`{id_col}` long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_probability_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """log10 probabilities of all documents under the trained model and under single-word counts."""
    return score_texts(scan_table(spark, base_dir, "documents", ["doc_id", "text"]), new_work_dir(spark, "text-symbols"))

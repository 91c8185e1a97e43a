"""Scoring texts with a weighted backoff automaton.

The model is trained on about six sevenths of the documents.  Words are
counted exactly, and every pair or triple of words that occurs twice is kept.
N-grams are smoothed by absolute discounting and become states and arcs; a
failure arc leads from each state to the one with a shorter history and costs
the backoff weight.  Texts are scored by traversing it, many words at a time.

The arcs grow with the corpus, so they stand in a stored table, and tasks hold
only the frequent ones.  Taking a rare arc changes a text's score by an amount
that depends on the arc alone: what it pays, less what the failure arc and the
shorter history would have paid.  The traversal therefore lists the n-grams it
has no arc for, and a join with the table adds those amounts.  The result is
that of the whole automaton, whichever arcs the tasks hold.

N-grams travel in parcels, one row per bucket of their hashes, and the documents
are scored in turns, so that the disk space needed stays near that of the texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslake.llm.parcels import buckets_of, gram_keys, near_order, opened, order_of, packed, parcels, starts, unpacked
from oddslake.llm.tables import RunTables, documents
from oddslake.llm.words import LOWER, blocks

# Documents with this remainder of crc32(doc_id as text) modulo 7 are held out.
HELD_OUT = 2
# Least share of all tokens of a word, and of an n-gram, that tasks hold in
# memory: at most 1 / share of them can reach it.  The others are joined.
WORD_SHARE = 2e-7
NGRAM_SHARE = 2e-6
# Occurrences from which an n-gram is part of the model.
LEAST = 2
DISCOUNT = 0.75
# Bits of a word's number.  Numbers from RARE up are hashes of words that tasks
# do not hold; two of them may share a number inside n-grams.
BITS = 31
RARE = 1 << 30
MASK = (1 << BITS) - 1
# Text that a task works on at a time, and counted keys that it holds before it
# hands them on.
BLOCK_BYTES = 1 << 20
HELD_KEYS = 1 << 20
# Parts in which the documents are scored, one after the other.
TURNS = 4
# Stands for the end of a text among the word hashes.
END = np.uint64(1)


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 7 == HELD_OUT


def texts_of(batch: pa.RecordBatch, column: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Per block: its rows, the token hashes, and where each text begins."""
    for block in blocks(batch.column(column), BLOCK_BYTES):
        hashes = block.word_hashes(LOWER)
        first = block.first + np.arange(len(block.first))
        yield block.rows, np.insert(hashes, block.first[1:], END), first


def merged(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Counts of equal keys added up."""
    keys, counts = (np.concatenate(x) for x in zip(*found))
    keys, kind = np.unique(keys, return_inverse=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.bincount(kind, counts).astype(np.int64))], ["key", "n"])


def count_keys(docs: DataFrame, keys_of) -> DataFrame:
    """Add up ``keys_of(tokens, first)`` over all texts: key, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, held = [], 0
            for _, tokens, first in texts_of(batch, 0):
                found.append(np.unique(keys_of(tokens, first), return_counts=True))
                held += len(found[-1][0])
                if held >= HELD_KEYS:
                    yield merged(found)
                    found, held = [], 0
            if found:
                yield merged(found)

    return docs.select("text").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def numbered(words: np.ndarray, ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The number of each token's word, or 0 for words not in ``words``."""
    if not len(words):
        return np.zeros(len(tokens), np.int64)
    order = near_order(tokens)  # neighbours in the search are neighbours in memory
    sought = tokens[order]
    at = np.minimum(np.searchsorted(words, sought), len(words) - 1)
    found = np.empty(len(tokens), np.int64)
    found[order] = np.where(words[at] == sought, ids[at], 0)
    return found


def coded(words: np.ndarray, ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Like ``numbered``, with a number from ``RARE`` up for other words."""
    found = numbered(words, ids, tokens)
    return np.where(found > 0, found, (tokens & np.uint64(RARE - 1)).astype(np.int64) | RARE)


def ngrams(code: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """History, last word and text of all n-grams of one to three words.

    The history is 0, a word's number, or two numbers side by side.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    two = text[1:] == text[:-1]
    three = two[1:] & two[:-1]
    pair = code[:-1] << BITS | code[1:]
    history = np.concatenate((np.zeros(len(code), np.int64), code[:-1][two], pair[:-1][three]))
    return history, np.concatenate((code, code[1:][two], code[2:][three])), np.concatenate((text, text[1:][two], text[2:][three]))


def count_ngrams(docs: DataFrame, number, buckets: int) -> DataFrame:
    """The n-grams that occur ``LEAST`` times or more: history, word, n.
    ``number`` is the broadcast pair of word hashes and numbers."""

    def added(history: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
        """Keys, histories, words and counts of the distinct n-grams, by key."""
        key = gram_keys(history, word)
        order = order_of(key)
        at = starts(key[order])
        first = order[at]
        return key[first], history[first], word[first], np.add.reduceat(n[order], at) if len(at) else n

    def sent(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        history, word = (np.concatenate(x) for x in zip(*parts))
        key, *columns = added(history, word, np.ones(len(word), np.int64))
        return pa.RecordBatch.from_arrays(parcels(buckets_of(key, buckets), columns), ["bucket", "size", "history", "word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for _, tokens, first in texts_of(batch, 0):
                found.append(ngrams(coded(*number.value, tokens), first)[:2])
                held += len(found[-1][0])
                if held >= 2 * HELD_KEYS:
                    yield sent(found)
                    found, held = [], 0
        if found:
            yield sent(found)

    def total(rows: pa.Table) -> pa.Table:
        _, *columns = added(*opened(rows, ["history", "word", "n"], [np.int64] * 3))
        often = columns[2] >= LEAST
        return pa.table([pa.array(c[often]) for c in columns], ["history", "word", "n"])

    found = docs.select("text").mapInArrow(run, "bucket int, size long, history binary, word binary, n binary")
    return found.groupBy("bucket").applyInArrow(total, "history long, word long, n long")


def weigh(grams: DataFrame, total: int, tables: RunTables) -> DataFrame:
    """The automaton as a table: history, word, n, p, back, extra.

    ``p`` is the arc's log10 probability and ``back`` the weight of the failure
    arc that leaves the state the n-gram leads to.  ``extra`` is what a text's
    score gains when the arc and that state are added to an automaton without
    them.  ``total`` is the denominator of the words' own probabilities.

    Stored tables hold counts, which take far less room than probabilities, and
    each is deleted once the next one stands; so is ``grams``, the run's table
    "ngrams".
    """
    short = F.col("history") <= MASK  # one or two words, which can be a history
    joined = F.shiftleft("history", BITS).bitwiseOR(F.col("word"))

    def chance(n: str, given: str) -> Column:
        """The probability by an n-gram's count and its history's; words have no history."""
        return F.when(F.col(given).isNull(), (F.col(n) + 1) / F.lit(float(total))).otherwise((F.col(n) - DISCOUNT) / F.col(given))

    words = tables.save(grams.where("history = 0").select("history", "word", "n", F.lit(None).cast("long").alias("given")), "single-words")
    given = grams.where(short).select(joined.alias("history"), F.col("n").alias("given"))
    arcs = tables.save(grams.where("history > 0").join(given, "history").select("history", "word", "n", "given"), "arcs")
    tables.drop("ngrams")
    # The same word after a history that is one word shorter.
    shorter = F.when(short, F.col("word")).otherwise(F.shiftleft(F.col("history").bitwiseAND(F.lit(MASK)), BITS).bitwiseOR(F.col("word")))
    lower = words.union(arcs.where(short)).select(joined.alias("shorter"), F.col("n").alias("lower_n"), F.col("given").alias("lower_given"))
    arcs = tables.save(arcs.withColumn("shorter", shorter).join(lower, "shorter").drop("shorter"), "smoothed")
    tables.drop("arcs")
    p, below = chance("n", "given"), chance("lower_n", "lower_given")
    left = lambda column: F.greatest(F.lit(1e-12), 1 - F.sum(column))
    backs = tables.save(arcs.groupBy("history").agg(F.log10(left(p) / left(below)).alias("back")), "backs")
    columns = ["history", "word", "n", "given"]
    arcs = arcs.join(backs, "history").select(*columns, (F.log10(p) - F.log10(below) - F.col("back")).alias("extra"))
    triples = tables.save(arcs.where(~short).select(*columns, F.lit(0.0).alias("back"), "extra"), "triples")
    states = words.withColumn("extra", F.lit(0.0)).union(arcs.where(short)).withColumn("state", joined)
    states = states.join(backs.withColumnRenamed("history", "state"), "state", "left").withColumn("back", F.coalesce("back", F.lit(0.0)))
    states = tables.save(states.select(*columns, "back", (F.col("extra") + F.col("back")).alias("extra")), "states")
    tables.drop("single-words", "smoothed", "backs")
    return states.union(triples).select("history", "word", "n", F.log10(p).alias("p"), "back", "extra")


class Automaton:
    """States, arcs and failure arcs that a task holds.

    ``words`` are the sorted hashes of the held words and ``ids`` their numbers,
    from 1; ``uni`` holds log10 probabilities by number.  ``arcs`` has columns
    history, word, p and back.  State 0 is the root, a word's state is its
    number, and pairs of words follow.
    """

    def __init__(self, words: np.ndarray, ids: np.ndarray, uni: np.ndarray, arcs: dict[str, np.ndarray]):
        self.words, self.ids, self.uni = words, ids, uni
        history, word, p, back = (arcs[c] for c in ("history", "word", "p", "back"))
        single, triple = history == 0, history > MASK
        pair = ~single & ~triple
        keys = history[pair] << BITS | word[pair]
        order = np.argsort(keys)
        self.pairs = keys[order]
        weight = np.zeros(len(uni))
        weight[word[single]] = back[single]
        self.weight = np.concatenate((weight, back[pair][order]))
        # Arcs by state and word, numbered from 1.
        keys = np.concatenate((keys, self.state(history[triple]) << BITS | word[triple]))
        order = np.argsort(keys)
        self.keys = keys[order]
        self.p = np.concatenate(([0.0], np.concatenate((p[pair], p[triple]))[order]))

    def state(self, pairs: np.ndarray) -> np.ndarray:
        """The states of pairs of words, or 0 for pairs that are not held."""
        return numbered(self.pairs, np.arange(len(self.pairs)) + len(self.uni), pairs)

    def traverse(self, code: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log10 probability of each text, and text and key of each n-gram that
        has no arc here.  Words that are not held add only the backoff weights
        before them.

        Before each word a text is in the state of the two words before it, or
        of one if that pair is not held, so all words take their arcs at once.
        """
        history, word, text = ngrams(code, first)
        state = np.where(history > MASK, self.state(history), history)
        arc = numbered(self.keys, np.arange(1, len(self.keys) + 1), state << BITS | word)
        out = np.flatnonzero(np.where(history == 0, word >= RARE, arc == 0))
        # Words that have one or two words before them, in the order of ``ngrams``.
        own = text[: len(code)]
        second, third = np.flatnonzero(own[1:] == own[:-1]) + 1, np.flatnonzero(own[2:] == own[:-2]) + 2
        _, one, two = np.split(arc, [len(code), len(code) + len(second)])
        known = np.where(code < RARE, code, 0)
        p = self.uni[known]
        p[second] = np.where(one > 0, self.p[one], self.weight[known[second - 1]] + p[second])
        p[third] = np.where(two > 0, self.p[two], self.weight[state[len(state) - len(two) :]] + p[third])
        return np.bincount(own, p, len(first) - 1), text[out], gram_keys(history[out], word[out])

    def score(self, text: list[int]) -> float:
        """Log10 probability of one text of word numbers, 0 for other words."""
        return float(self.traverse(np.array(text, np.int64), np.array([0, len(text)]))[0][0])


_ready: dict[str, Automaton] = {}


def buckets_for(tokens: int) -> int:
    """Buckets of n-grams, such that a task can hold those of one."""
    return max(64, 2 * tokens // HELD_KEYS)


def train(docs: DataFrame, tables: RunTables, share: float = NGRAM_SHARE) -> tuple[DataFrame, DataFrame, dict]:
    """The table of word counts (key, n), the automaton's table, and the part
    of it that tasks hold: n-grams with at least ``share`` of all tokens."""
    counts = tables.save(count_keys(docs, lambda tokens, first: tokens), "words")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") >= WORD_SHARE * tokens).toPandas().sort_values(["n", "key"], ascending=[False, True])
    words = frequent["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    words, ids = words[order], order + 1
    uni = np.concatenate(([0.0], np.log10((frequent["n"].to_numpy(np.int64) + 1) / (tokens + distinct + 1))))
    number = docs.sparkSession.sparkContext.broadcast((words, ids))
    grams = tables.save(count_ngrams(docs, number, buckets_for(tokens)), "ngrams")
    arcs = weigh(grams, tokens + distinct + 1, tables)
    # An n-gram is never more frequent than its words, so its words are held too.
    held = arcs.where(F.when(F.col("history") == 0, (F.col("word") < RARE) & (F.col("back") != 0)).otherwise(F.col("n") >= max(share, WORD_SHARE) * tokens))
    held = {name: column.to_numpy() for name, column in held.select("history", "word", "p", "back").toPandas().items()}
    return counts, arcs, {"name": tables.folder, "parts": (words, ids, uni, held), "tokens": tokens, "distinct": distinct}


# Kinds of parcels, and how many bytes of a key they hold besides its bucket.
WORDS, NGRAMS = 1, 2
KEY_BYTES = {WORDS: 8, NGRAMS: 6}
PARCEL = "kind int, size long, key binary, value binary"
# Texts that a task has scored together; they stand in a row of their own.
SCORED = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
PART = "part long, docs array<struct<doc_id: long, n_tokens: long, n_known: long, base_score: double, score: double>>"


def lookup_table(counts: DataFrame, arcs: DataFrame, buckets: int) -> DataFrame:
    """Parcels of all words, with log10(n + 1), and of all arcs, with what they add."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            found.append([c.to_numpy() for c in batch.columns])
            held += batch.num_rows
            if held >= HELD_KEYS:
                yield from sent(found)
                found, held = [], 0
        if found:
            yield from sent(found)

    def sent(found: list[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        kinds, history, word, value = (np.concatenate(x) for x in zip(*found))
        keys = np.where(kinds == WORDS, history.view(np.uint64), gram_keys(history, word))
        for kind in KEY_BYTES:
            order = np.flatnonzero(kinds == kind)
            order = order[order_of(keys[order])]
            yield parcels_of(kind, buckets_of(keys[order], buckets), keys[order], value[order])

    words = counts.select(F.lit(WORDS).alias("kind"), F.col("key").alias("history"), F.lit(0).cast("long").alias("word"), F.log10(F.col("n") + 1).alias("value"))
    arcs = arcs.select(F.lit(NGRAMS), "history", "word", "extra")
    return words.union(arcs).mapInArrow(run, f"bucket int, {PARCEL}")


def parcels_of(kind: int, bucket: np.ndarray, keys: np.ndarray, value: np.ndarray) -> pa.RecordBatch:
    number, *rest = parcels(bucket, [keys, value], [KEY_BYTES[kind], 8])
    return pa.RecordBatch.from_arrays([number, pa.array([kind] * len(number), pa.int32()), *rest], ["bucket", "kind", "size", "key", "value"])


def score_held(batches: Iterator[pa.RecordBatch], sent, buckets: int) -> Iterator[pa.RecordBatch]:
    """Score texts with what tasks hold of the model.  Returns them in parts,
    with parcels of the words and n-grams to look up; their values are the
    texts' places in the part."""
    model = sent.value
    if model["name"] not in _ready:
        _ready.clear()
        _ready[model["name"]] = Automaton(*model["parts"])
    automaton = _ready[model["name"]]
    uni = automaton.uni.copy()
    uni[0] = unseen = -np.log10(model["tokens"] + model["distinct"] + 1)
    part = TaskContext.get().partitionId() << 32
    docs, asked, texts, held = [], {kind: [] for kind in KEY_BYTES}, 0, 0

    def parts() -> Iterator[pa.RecordBatch]:
        for kind, found in asked.items():
            keys, text = (np.concatenate(x) for x in zip(*found))
            bucket = buckets_of(keys, buckets)
            order = order_of(bucket.astype(np.uint64) << np.uint64(44) | text.astype(np.uint64) << np.uint64(23))
            rows = parcels_of(kind, bucket[order], keys[order], text[order])
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([part] * len(rows), pa.int64()), pa.nulls(len(rows), kind_of_docs)], names)
        columns = [pa.concat_arrays(c) for c in zip(*docs)]
        listed = pa.ListArray.from_arrays(pa.array([0, texts], pa.int32()), pa.StructArray.from_arrays(columns, SCORED))
        at = pa.array([part % buckets], pa.int32())
        yield pa.RecordBatch.from_arrays([at, *(pa.nulls(1, t) for t in (pa.int32(), pa.int64(), pa.binary(), pa.binary())), pa.array([part], pa.int64()), listed], names)

    names = ["bucket", "kind", "size", "key", "value", "part", "docs"]
    kind_of_docs = pa.list_(pa.struct([(c, pa.float64() if "score" in c else pa.int64()) for c in SCORED]))
    for batch in batches:
        for rows, hashes, first in texts_of(batch, 1):
            code = coded(automaton.words, automaton.ids, hashes)
            word = np.where(code < RARE, code, 0)
            size = np.diff(first)
            known = np.add.reduceat(word > 0, first[:-1], dtype=np.int64)
            score, text, keys = automaton.traverse(code, first)
            base = np.add.reduceat(uni[word], first[:-1])
            docs.append([batch.column(0)[rows], pa.array(size), pa.array(known), pa.array(base), pa.array(score + unseen * (size - known))])
            rare = np.flatnonzero(word == 0)
            asked[WORDS].append((hashes[rare], np.repeat(np.arange(len(size)), size)[rare] + texts))
            asked[NGRAMS].append((keys, text + texts))
            texts, held = texts + len(size), held + len(hashes)
            if held >= HELD_KEYS:
                yield from parts()
                docs, asked, texts, held, part = [], {kind: [] for kind in KEY_BYTES}, 0, 0, part + 1
    if docs:
        yield from parts()


def answer(asked: pa.Table, stored: pa.Table) -> pa.Table:
    """What the words and n-grams found in one bucket add to each text.

    A key of an answer is the text's place and, above 32 bits, the number of
    finds; its value is their sum.  Rows of texts pass unchanged.
    """
    shelves = {}
    for kind, width in KEY_BYTES.items():
        keys, value = opened(stored.filter(pc.equal(stored["kind"], kind)), ["key", "value"], [np.uint64, np.float64], [width, 8])
        order = order_of(keys)
        shelves[kind] = keys[order], value[order]
    rows = asked.drop_columns("bucket").to_pylist()
    for row in rows:
        if row["kind"] is None:
            continue
        keys, value = shelves[row["kind"]]
        wanted = unpacked(row["key"], row["size"], np.uint64, KEY_BYTES[row["kind"]])
        at = numbered(keys, np.arange(1, len(keys) + 1), wanted)
        text = unpacked(row["value"], row["size"])[at > 0]
        total, finds = np.bincount(text, value[at[at > 0] - 1]), np.bincount(text)
        text = np.flatnonzero(finds)
        row |= {"size": len(text), "key": packed(finds[text] << 32 | text), "value": packed(total[text])}
    return pa.Table.from_pylist([row for row in rows if row["size"] != 0], asked.schema.remove(asked.schema.get_field_index("bucket")))


def add_answers(rows: pa.Table) -> pa.Table:
    """The texts of one part with all answers added."""
    docs = pc.list_flatten(rows["docs"].combine_chunks())
    ids, size, known, base, score = docs.flatten()
    known, base, score = (c.to_numpy().copy() for c in (known, base, score))
    for kind in KEY_BYTES:
        key, value = opened(rows.filter(pc.equal(rows["kind"], kind)), ["key", "value"], [np.int64, np.float64])
        text = key & 0xFFFFFFFF
        added = np.bincount(text, value, len(score))
        score += added
        if kind == WORDS:
            base += added
            known += np.bincount(text, key >> 32, len(score)).astype(np.int64)
    return pa.table([ids, size, known, base, score], SCORED)


def score_texts(docs: DataFrame, share: float = NGRAM_SHARE) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score.

    A null or empty text has one token, its end.  ``base_score`` adds up the
    words' own smoothed log10 probabilities; ``score`` is the automaton's.
    ``share`` moves n-grams between the tasks' memory and a join, and does not
    change the result.
    """
    tables = RunTables(docs.sparkSession)
    with tables.short_shuffles():
        counts, arcs, model = train(docs.where(~held_out()), tables, share)
        buckets = buckets_for(model["tokens"])
        stored = tables.save(lookup_table(counts, arcs, buckets), "lookup")
        tables.drop("words", "states", "triples")
    tokens, distinct = model["tokens"], model["distinct"]
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(docs: DataFrame) -> DataFrame:
        asked = docs.select("doc_id", "text").mapInArrow(lambda batches: score_held(batches, sent, buckets), f"bucket int, {PARCEL}, {PART}")
        answers = asked.groupBy("bucket").cogroup(stored.groupBy("bucket")).applyInArrow(answer, f"{PARCEL}, {PART}")
        return answers.groupBy("part").applyInArrow(add_answers, "doc_id long, n_tokens long, n_known long, base_score double, score double")

    # Lookups take more room than the texts, so only a share of them is stored
    # at a time.  A null id has a hash, too.
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(TURNS))
    with tables.short_shuffles():
        turns = [tables.save(scored(docs.where(turn == k)), f"scores-{k}") for k in range(TURNS)]
    rows = functools.reduce(DataFrame.union, turns)
    tables.drop("lookup")
    return rows.select(
        "doc_id",
        held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Train on all documents that are not held out, and score every one."""
    return score_texts(documents(spark, root))

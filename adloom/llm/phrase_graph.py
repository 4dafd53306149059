"""Phrases whose words belong together, counted on a weighted de Bruijn graph.

Words are hashed and each text is cut into pieces at punctuation. Only the
longest grams are counted from text: four words in a row are an edge from the
node of the first three to the node of the last three. A piece's last three,
two and one words have no edge; they are kept as corrections of their nodes.
The count of three words is then the flow out of their node plus its
corrections, and the count of two words the same sum over all third words.

Edges whose neighbour has no other way in or out are compacted into passages:
fixed texts of any length that always occur as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adloom.functions.numbering import top_k_per_group
from adloom.llm import textblocks as tb
from adloom.session import checkpointed, scratch_path, send_package

_BYTES = np.arange(256)
IS_BREAK = np.isin(_BYTES, list(b".,;:!?")) | ((_BYTES >= 0x0A) & (_BYTES <= 0x0D))
IS_WORD = ~IS_BREAK & (_BYTES != 0x20) & (_BYTES != 0x09)

#: Words of text whose edges a task sums before they are shuffled.
EDGES_PER_SUM = 2_000_000
#: Words counted in one partition, unless the session asks for more partitions.
WORDS_PER_PARTITION = 1_500_000
#: A word that makes up this part of all words is hot; there are at most as many hot words.
HOT_PART = 1000
SALTS = 64
GRAM = ["a", "b", "c", "d"]
_GRAM_FACTORS = np.array([1, 0x1E3779B97F4A7C15, 0x3F58476D1CE4E5B9, 0x14D049BB133111EB], np.int64)


def _word_keys(block: tb.Block, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, end and key of every word; equal words of two languages have different keys."""
    text, starts, ends = block.runs(IS_WORD)
    hashes = tb.span_hashes(block.prefix_sums(fold_case=True), starts, ends)
    keys = tb.mix(hashes ^ langs[block.first_row + text])
    return text, starts, ends, np.where(keys == 0, np.uint64(1), keys).view(np.int64)


def _lang_hashes(column: pa.Array) -> np.ndarray:
    coded = column.dictionary_encode()
    hashes = [int.from_bytes(hashlib.blake2b(x.as_py().encode(), digest_size=8).digest(), "little")
              for x in coded.dictionary]
    return np.array(hashes, np.uint64)[coded.indices.to_numpy(zero_copy_only=False)]


def _texts(docs: DataFrame) -> DataFrame:
    send_package(docs.sparkSession)
    return docs.selectExpr("cast(text as string) text", "coalesce(cast(lang as string), 'und') lang")


def word_counts(docs: DataFrame) -> DataFrame:
    """(``key``, ``lang``, ``word``, ``n``) for every word of each language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = _lang_hashes(batch.column(1))
            for block in tb.text_blocks(batch.column(0), 4 * tb.BLOCK_BYTES):
                text, starts, ends, keys = _word_keys(block, langs)
                keys, first, n = np.unique(keys, return_index=True, return_counts=True)
                data = block.data.tobytes().lower()
                yield pa.RecordBatch.from_pydict({
                    "key": keys, "lang": batch.column(1).take(pa.array(block.first_row + text[first], pa.int64())),
                    "word": pa.array([data[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist())],
                                     pa.string()),
                    "n": n.astype(np.int64)})

    found = _texts(docs).mapInArrow(count, "key long, lang string, word string, n long")
    return found.groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))


def gram_sums(columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Distinct grams of the four ``columns`` with their counts; the columns are sorted in place to save memory."""
    # Equal grams have equal keys and come together; the grams themselves tell where the next begins.
    order = np.argsort(columns.T @ _GRAM_FACTORS)
    new = np.zeros(len(order), dtype=bool)
    new[0] = True
    for column in columns:
        column[:] = column[order]
        new[1:] |= column[1:] != column[:-1]
    first = np.flatnonzero(new)
    n = np.diff(first, append=len(order))
    for at in range(0, len(first), 100_000):
        some = first[at: at + 100_000]
        yield pa.RecordBatch.from_pydict({**dict(zip(GRAM, columns[:, some])), "n": n[at: at + 100_000]})


def graph_edges(docs: DataFrame) -> DataFrame:
    """(``a``, ``b``, ``c``, ``d``, ``n``): four words in a row, or a piece's last two or three followed by zeros.

    Every word but a piece's last starts one row, so no occurrence is counted
    twice. Rows are summed within each task; several can have the same gram.
    """
    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = np.empty((4, EDGES_PER_SUM), np.int64), 0
        for batch in batches:
            langs = _lang_hashes(batch.column(1))
            for block in tb.text_blocks(batch.column(0), tb.BLOCK_BYTES // 4):
                text, starts, _, keys = _word_keys(block, langs)
                piece = np.cumsum(IS_BREAK[block.data])[starts] + text
                grams = np.zeros((4, len(keys)), np.int64)
                grams[0] = keys
                for k in (1, 2, 3):
                    same = piece[k:] == piece[:-k]
                    grams[k, : len(keys) - k][same] = keys[k:][same]
                grams = grams[:, grams[1] != 0]
                while grams.shape[1]:
                    taken = grams[:, : EDGES_PER_SUM - size]
                    grams = grams[:, taken.shape[1]:]
                    held[:, size: size + taken.shape[1]] = taken
                    size += taken.shape[1]
                    if size == EDGES_PER_SUM:
                        yield from gram_sums(held)
                        size = 0
        if size:
            yield from gram_sums(held[:, :size])

    return _texts(docs).mapInArrow(edges, "a long, b long, c long, d long, n long")


def frequent_grams(edges: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """(``a``, ``b``, ``c``, ``d``, ``n``) for all phrases of two to four words with ``min_count`` or more.

    Edges are shuffled once, by their first two words, and summed into all
    three lengths there. Pairs of two hot words are spread by their third one.
    """
    spark = edges.sparkSession
    total = words.agg(F.sum("n")).first()[0] or 0
    hot = [r["key"] for r in words.where(F.col("n") * HOT_PART >= total).select("key").collect()]
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                     min(10_000, total // WORDS_PER_PARTITION + 1))
    both_hot = F.col("a").isin(hot) & F.col("b").isin(hot)
    spread = edges.withColumn("salt", F.when(both_hot, F.pmod("c", F.lit(SALTS))).otherwise(0)) \
        .repartition(partitions, "a", "b", "salt")
    lengths = spread.selectExpr("a", "b", "salt", "n", "stack(3, 2, 0L, 0L, 3, c, 0L, 4, c, d) as (words, c, d)") \
        .where("words = 2 or c != 0 and (words = 3 or d != 0)")
    sums = lengths.groupBy("a", "b", "salt", "c", "d").agg(F.sum("n").alias("n"))
    return sums.where((F.col("n") >= min_count) | both_hot & (F.col("c") == 0)) \
        .groupBy(*GRAM).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _part(first: int, last: int) -> str:
    """SQL of the gram made of words ``first`` to ``last``."""
    taken = GRAM[first: last + 1]
    return "named_struct(" + ", ".join(f"'{name}', {word}" for name, word in zip(
        GRAM, taken + ["0L"] * (4 - len(taken)))) + ")"


def passages(grams: DataFrame) -> DataFrame:
    """The passage of every edge: (``gram``, ``passage``, ``place``, ``passage_words``).

    Two overlapping edges belong to one passage if the node between them has
    no other edge and no piece starts or ends there, which shows in equal
    counts of all three. Each round doubles how far an edge sees towards the
    start of its passage (``passage``, that start's edge). No passage is a
    ring, since some piece would have to start in it.
    """
    gram = F.struct(*GRAM)
    edges = grams.where("d != 0")
    node = grams.where("c != 0 and d = 0").select(gram.alias("node"), F.col("n").alias("flow"))
    into = edges.selectExpr(f"{_part(1, 3)} node", f"{_part(0, 3)} before", "n flow")
    out = edges.selectExpr(f"{_part(0, 2)} node", f"{_part(0, 3)} gram", "n flow")
    links = node.join(into, ["node", "flow"]).join(out, ["node", "flow"]).select("gram", "before")
    seen = edges.select(gram.alias("gram")).join(links, "gram", "left").select(
        "gram", F.coalesce("before", "gram").alias("passage"), F.col("before").isNotNull().cast("long").alias("place"))
    reach = None
    while True:
        seen = checkpointed(seen)
        now = seen.agg(F.sum("place")).first()[0]
        if now == reach or not now:
            break
        reach = now
        ahead = seen.select(F.col("gram").alias("passage"), F.col("passage").alias("next"), F.col("place").alias("more"))
        seen = seen.join(ahead, "passage").select("gram", F.col("next").alias("passage"),
                                                  (F.col("place") + F.col("more")).alias("place"))
    length = seen.groupBy("passage").agg((F.count(F.lit(1)) + 3).alias("passage_words"))
    return seen.join(length, "passage").select("gram", "passage", "place", "passage_words")


def _with_weakest_cut(grams: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``score``, ``l`` and ``r`` of the cut whose two parts hold together least."""
    sides = ", ".join(f"named_struct('cut', {k}, 'side', '{side}', 'part', {part}, 'there', {GRAM[k]} != 0)"
                      for k in (1, 2, 3) for side, part in (("l", _part(0, k - 1)), ("r", _part(k, 3))))
    parts = grams.selectExpr("a", "b", "c", "d", "n", f"inline(filter(array({sides}), x -> x.there))")
    known = counts.select(F.struct(*GRAM).alias("part"), F.col("n").alias("part_n"))
    sums = parts.join(known, "part").groupBy(*GRAM, "n").agg(*[
        F.sum(F.when((F.col("cut") == k) & (F.col("side") == side), F.col("part_n"))).alias(f"{side}{k}")
        for k in (1, 2, 3) for side in ("l", "r")])
    # Twenty digits hold any count, so no product is cut off.
    cuts = ", ".join(f"if(l{k} is null, null, named_struct('score', (cast(n as decimal(20,0)) * 2000000) div "
                     f"(cast(l{k} as decimal(20,0)) + r{k}), 'cut', {k}, 'l', l{k}, 'r', r{k}))" for k in (1, 2, 3))
    return sums.selectExpr(*GRAM, "n", f"array_min(array({cuts})) weakest") \
        .selectExpr(*GRAM, "n", "weakest.score score", "weakest.l l", "weakest.r r")


def _without_fragments(grams: DataFrame, share: float) -> DataFrame:
    """Drop phrases that stand inside one longer phrase at least ``share`` of the time."""
    inner = ", ".join(f"named_struct('part', {_part(i, j)}, 'there', {GRAM[last]} != 0)"
                      for i, j, last in ((0, 1, 2), (1, 2, 2), (2, 3, 3), (0, 2, 3), (1, 3, 3)))
    longest = grams.selectExpr("n", f"inline(filter(array({inner}), x -> x.there))") \
        .groupBy("part").agg(F.max("n").alias("within"))
    percent = round(100 * share)
    found = grams.withColumn("part", F.struct(*GRAM)).join(longest, "part", "left")
    return found.where(f"within is null or 100 * within < {percent} * n").drop("part", "within")


def _with_text(grams: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``phrase``, the words joined by a space, and ``lang``."""
    spelled = grams.selectExpr("struct(a, b, c, d) gram", "posexplode(filter(array(a, b, c, d), x -> x != 0)) (at, key)") \
        .join(words.select("key", "lang", "word"), "key") \
        .groupBy("gram").agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("w"))
    return grams.withColumn("gram", F.struct(*GRAM)).join(spelled, "gram") \
        .withColumn("phrase", F.expr("array_join(w.word, ' ')")).drop("w")


def collocations(docs: DataFrame, min_count: int = 30, fragment_share: float = 0.8, top: int = 2000) -> DataFrame:
    """The phrases of two to four words that hold together most, by language.

    ``docs`` has ``text`` and ``lang``. ASCII letters are lower-cased, pieces
    end at ``. , ; : ! ?`` and line ends, words at spaces and tabs. A phrase
    is cut after each of its words; with ``a`` its count and ``l`` and ``r``
    those of the two parts, ``score`` is two million times ``a / (l + r)``,
    rounded down, at the cut where it is lowest. Phrases that stand inside
    one longer frequent phrase ``fragment_share`` of the time are dropped.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language), ``score`` and, for phrases of four words,
    ``passage_words``: how many words always occur together around it. A null
    text has no words and a null language is ``und``; repeated rows count
    each time; an empty table has no phrases; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "phrase-graph")
    word_counts(docs).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    frequent_grams(graph_edges(docs), words, min_count).write.parquet(f"{folder}/grams")
    grams = spark.read.parquet(f"{folder}/grams")

    known = words.where(F.col("n") >= min_count)
    counts = grams.unionByName(known.selectExpr("key a", "0L b", "0L c", "0L d", "n"))
    kept = _with_text(_with_weakest_cut(_without_fragments(grams, fragment_share), counts), known)
    best = top_k_per_group(kept, ["lang"], [F.desc("score"), F.desc("n"), F.asc("phrase")], top, ["phrase"],
                           rank_name="rank").withColumnRenamed("n", "a_count")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").join(passages(grams).select("gram", "passage_words"), "gram", "left").selectExpr(
        "lang", "cast(rank as long) rank", "phrase", "a_count a", "l", "r", "n", "score", "passage_words")

"""Finding and removing benchmark passages in training text.

The test items, as normalised words, form one generalised suffix automaton. The
words of a document stream through it, and after every word the automaton knows
the longest run of words, ending there, that some item holds too. A run of
thirteen words is a hit, and so is a whole item that is shorter than that.
Hits that cover a twentieth of a document make it contaminated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tessera.llm.rows import map_batches, slices
from tessera.session import run_dir

WINDOW = 13
#: Contaminated from this share of the words on: one in 20.
COVERAGE = 20
#: Benchmark text for one automaton, which takes some 100 times its size in memory; more items mean more passes.
PART_BYTES = 2_000_000
#: Stands where a passage was removed, so that the words around it can't join to a new one.
GAP = "\n…\n"

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
#: Lower-cases ASCII letters and blanks every ASCII byte that is neither letter nor digit.
NORMAL = bytes(b if b > 127 or 48 <= b < 58 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """The normalised words of a text."""
    return text.encode("utf-8", "replace").translate(NORMAL).split()


class SuffixAutomaton:
    """All word runs of all items; a state stands for runs with the same continuations."""

    def __init__(self, items: tuple[tuple[str, str], ...], window: int = WINDOW):
        self.step, self.link, self.size, self.window = [{}], [-1], [0], window
        texts = [(name, words_of(text)) for name, text in items]
        for _, words in texts:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: By state: the windows that end in it, as (number of words, items).
        self.ends: dict[int, list[tuple[int, set[str]]]] = {}
        for name, words in texts:
            state, n = 0, min(window, len(words))
            for i, word in enumerate(words):
                state = self.step[state][word]
                while self.size[self.link[state]] >= n:
                    state = self.link[state]
                if i + 1 >= n:
                    self._mark(state, n, name)
        #: By state: the nearest state with windows among itself and the shorter runs it stands above.
        self.nearest = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.size.__getitem__):
            self.nearest[state] = state if state in self.ends else self.nearest[self.link[state]]

    def _mark(self, state: int, n: int, name: str) -> None:
        for size, names in self.ends.setdefault(state, []):
            if size == n:
                names.add(name)
                return
        self.ends[state].append((n, {name}))

    def _new(self, step: dict, link: int, size: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.size.append(size)
        return len(self.link) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """Add one word after the run that ``last`` stands for; the state of the longer run."""
        known = self.step[last].get(word)
        if known is not None:
            return known if self.size[known] == self.size[last] + 1 else self._part(last, word, known)
        new, state = self._new({}, 0, self.size[last] + 1), last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        if state >= 0:
            known = self.step[state][word]
            self.link[new] = known if self.size[known] == self.size[state] + 1 else self._part(state, word, known)
        return new

    def _part(self, state: int, word: bytes, known: int) -> int:
        """Split off the runs of ``known`` that are no longer than the one through ``state``."""
        copy = self._new(dict(self.step[known]), self.link[known], self.size[state] + 1)
        self.link[known] = copy
        while state >= 0 and self.step[state].get(word) == known:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words [first, last) inside windows, merged, and the items that the windows belong to."""
        step, link, size, nearest, root = self.step, self.link, self.size, self.nearest, self.step[0]
        spans, names, state, length = [], set(), 0, 0
        for i, word in enumerate(words):
            then = step[state].get(word)
            if then is None:
                if not state:
                    continue
                while then is None and state:
                    state = link[state]
                    then = step[state].get(word)
                length = size[state]
                if then is None:
                    continue
            state, length = then, length + 1
            end = nearest[state]
            longest = 0
            while end:
                for n, found in self.ends[end]:
                    if n <= length:
                        names |= found
                        longest = max(longest, n)
                end = nearest[link[end]]
            if longest:
                first = i + 1 - longest
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, i + 1))
        return spans, names


@lru_cache(maxsize=1)
def automaton_of(items: tuple[tuple[str, str], ...]) -> SuffixAutomaton:
    """One automaton per worker process."""
    return SuffixAutomaton(items)


def _parts(benchmark: DataFrame) -> Iterator[tuple[tuple[str, str], ...]]:
    """The items in parts of about PART_BYTES, one at a time."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                             F.col("text")).where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-total // PART_BYTES))
    for i in range(count):
        yield tuple(sorted(map(tuple, items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == i).collect())))


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Every document as a struct ``row``, its number of words, and where it holds benchmark passages.

    Columns: row, n_words, spans (array of first and last: word positions, the
    last one excluded; parts of a large benchmark may give spans that overlap),
    items (array of item ids). Each part of the benchmark takes one pass over
    the documents; the tables between passes lie in the shared folder.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_words"),
                       F.expr("cast(array() as array<struct<first: int, last: int>>)").alias("spans"),
                       F.expr("cast(array() as array<string>)").alias("items"))
    schema = StructType([StructField(f.name, f.dataType) for f in rows.schema])

    def passing(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "row", text):
                counts, spans, items = [], part["spans"].to_pylist(), part["items"].to_pylist()
                for i, value in enumerate(part["row"].field(text).to_pylist()):
                    words = words_of(value or "")
                    found, names = automaton_of(shared.value).hits(words)
                    counts.append(len(words))
                    spans[i] += [{"first": a, "last": b} for a, b in found]
                    items[i] += names
                yield pa.RecordBatch.from_arrays(
                    [part["row"], pa.array(counts, pa.int64()), pa.array(spans, part["spans"].type),
                     pa.array(items, part["items"].type)], ["row", "n_words", "spans", "items"])
        return run

    for i, items in enumerate(_parts(benchmark)):
        if i:
            path = run_dir(spark, "passages")
            rows.write.parquet(path)
            rows = spark.read.parquet(path)
        rows = map_batches(rows, passing(spark.sparkContext.broadcast(items)), schema)
    return rows


def _hit_words(spans: Column) -> Column:
    """Number of words inside spans, which may overlap."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("to")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(span["last"] - F.greatest(span["first"], done["to"]), F.lit(0))).alias("n"),
            F.greatest(done["to"], span["last"]).alias("to")))["n"]


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark overlap per document.

    Columns: doc_id, n_words, n_hit (words inside passages), n_items, items_sha256
    (of the ids of the items found, sorted as strings and joined by commas),
    contaminated. A null or empty text has no words and is clean, and so is
    every document if the benchmark is empty. Repeated rows are judged one by one.
    """
    found = find_passages(docs.select("doc_id", "text"), benchmark)
    names = F.array_sort(F.array_distinct("items"))
    return (found.select(F.col("row.doc_id").alias("doc_id"), "n_words", _hit_words(F.col("spans")).alias("n_hit"),
                         F.size(names).cast("long").alias("n_items"),
                         F.sha2(F.array_join(names, ","), 256).alias("items_sha256"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (COVERAGE * F.col("n_hit") >= F.col("n_words"))))


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given spans of words; a gap mark stands for each run that is gone."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, at, done = [], 0, 0
    for first, last in sorted(spans):
        if last > done:
            if first > done or not kept:
                kept.append(text[at:places[first][0]])
            at, done = places[last - 1][1], last
    return GAP.join([*kept, text[at:]])


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """All documents with all columns; contaminated ones lose the benchmark passages from their text."""
    found = find_passages(docs, benchmark, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "row", text):
            row = part["row"]
            at = row.type.get_field_index(text)
            new = [cut_words(value, [(s["first"], s["last"]) for s in spans]) if spans else value
                   for value, spans in zip(row.field(at).to_pylist(), part["spans"].to_pylist())]
            columns = [row.field(i) if i != at else pa.array(new, row.type[at].type) for i in range(row.type.num_fields)]
            yield pa.RecordBatch.from_arrays(columns, [field.name for field in row.type])

    spans = F.when(COVERAGE * _hit_words(F.col("spans")) >= F.col("n_words"), F.col("spans"))
    return map_batches(found.select("row", spans.alias("spans")), run, docs.schema)

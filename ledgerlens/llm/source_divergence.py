"""How far the sources of each language differ in their words.

Identical texts of a language are grouped first, with the number of copies in each source, so
that each is split into terms once and its counts are weighted by the copies. Term counts by
source give every source's share of each term, and the divergence of two sources is a sum over
all terms. Most sources lack most terms, and there the summand is the same for all terms. So
only terms that at least one of the two sources holds are evaluated, in blocks of terms, and
the rest is one product.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import identified
from ledgerlens.llm.sequences import text_of
from ledgerlens.sources.storage import materialize

#: Shares are whole numbers of this part.
SCALE = 1_000_000_000
#: Term counts that a worker holds before it passes them on, and counts in a block of terms.
HELD, BLOCK = 500_000, 200_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Every byte of a character beyond ASCII is 0x80 or more, so bytes and characters split alike.
_find_terms = re.compile(rb"[a-z\x80-\xff]+").findall
Batches = Iterator[pa.RecordBatch]


def audit_sources(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", id_col: str = "doc_id",
    least_documents: int = 3, top_terms: int = 200,
) -> DataFrame:
    """``lang, source, part, item, value, rank``: two reports on each source of a language.

    Terms are runs of ASCII letters and characters beyond ASCII, with A-Z in lower case. A
    language keeps those in at least ``least_documents`` of its documents, copies included. The
    share of a term in a source is ``1 + floor(SCALE * (count + 1) / (all counts + kept terms))``,
    and two shares ``p`` and ``q`` diverge by ``floor((p - q)^2 / q)``.

    Part ``pair`` ranks the other sources of the language (``item``) by the divergence from them,
    summed over all kept terms. Part ``term`` ranks the ``top_terms`` terms that the source uses
    more than its language does. Ranks begin at 1, the greatest value first, then by item.

    Null texts, languages and sources count as ``''``. Sources without terms have pairs as well,
    of value 0 if the language keeps no term. Repeated and null ids are documents of their own.
    """
    # Written, since each language's terms are chosen from the counts that they then filter.
    terms = materialize(_term_counts(docs, text_col, lang_col, source_col, id_col), "term_counts")
    groups = docs.select(_filled(lang_col).alias("lang"), _filled(source_col).alias("source")).distinct()

    of_lang = terms.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("uses").alias("lang_uses")).where(F.col("documents") >= least_documents)
    kept = materialize(terms.join(of_lang.drop("documents"), ["lang", "term"]).select("lang", "source", "term", "uses", "lang_uses"), "kept_terms")
    sizes = kept.groupBy("lang", "source").agg(F.sum("uses").alias("n"), F.count("*").alias("held"))
    per_lang = Window.partitionBy("lang")
    lang_terms = kept.select("lang", "term").distinct().groupBy("lang").agg(F.count("*").alias("v"))
    groups = groups.join(sizes, ["lang", "source"], "left").join(lang_terms, "lang", "left").fillna(0, ["n", "held", "v"])
    number = F.row_number().over(per_lang.orderBy("source")) - 1
    # One row for each source of a language, with its number and the size of the language.
    groups = materialize(
        groups.select("lang", "source", "n", "v", number.alias("number"), F.sum("n").over(per_lang).alias("lang_n"), F.sum("held").over(per_lang).alias("lang_held"),
                      F.count("*").over(per_lang).alias("sources")),
        "source_sizes",
    )
    shares = kept.join(groups, ["lang", "source"]).withColumn("p", _share("uses", "n", "v"))
    reports = _pairs(shares, groups).union(_terms(shares, top_terms))
    return reports.select("lang", "source", "part", "item", "value", "rank")


def _filled(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _share(uses: str, n: str, v: str) -> Column:
    """In decimals, since ``SCALE`` times a count can be too much for a long."""
    return F.expr(f"1 + cast(coalesce({uses}, 0) + 1 as decimal(20,0)) * {SCALE}BD div nullif({n} + {v}, 0)")


def _ranked(reports: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return reports.withColumn("rank", F.row_number().over(order))


def _terms(shares: DataFrame, most: int) -> DataFrame:
    p, q = F.col("p"), F.col("q")
    above = shares.withColumn("q", _share("lang_uses", "lang_n", "v")).where(p > q)
    found = above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    return _ranked(found).where(F.col("rank") <= most)


def _pairs(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Blocks of terms, each with a row for every source, are summed up pair by pair."""
    # A block returns a row for each pair of sources, so blocks grow with the number of pairs.
    blocks = F.expr(f"cast(lang_held div least(greatest({BLOCK}, sources * sources), 20 * {BLOCK}) + 1 as int)")
    held = shares.select("lang", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), "term", "number", "p")
    absent = groups.select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.lit(None).cast("string").alias("term"), "number",
                           F.coalesce(_share("null", "n", "v"), F.lit(1)).alias("p"))
    summed = held.union(absent).groupBy("lang", "block").applyInArrow(_diverged, "lang string, number int, other int, value long")
    total = summed.groupBy("lang", "number", "other").agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("long").alias("value"))
    own = groups.select("lang", "source", "number")
    other = groups.select("lang", F.col("source").alias("item"), F.col("number").alias("other"))
    return _ranked(total.join(own, ["lang", "number"]).join(other, ["lang", "other"]).select("lang", "source", F.lit("pair").alias("part"), "item", "value"))


def _diverged(table: pa.Table) -> pa.Table:
    """The summed divergences of all pairs of sources over the terms of one block."""
    absent = table.column("term").is_null().to_numpy()
    number, p = table.column("number").to_numpy(), table.column("p").to_numpy()
    none = np.zeros(absent.sum(), np.int64)  # each source's share of a term that it lacks
    none[number[absent]] = p[absent]
    names = table.column("term").combine_chunks().filter(pa.array(~absent)).dictionary_encode()
    by_source = np.argsort(number[~absent], kind="stable")
    term, owner, p = names.indices.to_numpy(zero_copy_only=False)[by_source], number[~absent][by_source], p[~absent][by_source]
    ends = np.searchsorted(owner, np.arange(len(none) + 1))
    held = np.diff(ends)

    def summed(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])[ends]  # exact, as the differences fit even if the sums wrap around
        return np.diff(sums)

    values = np.zeros((len(none), len(none)), np.int64)
    for k, missing in enumerate(none):
        own = np.zeros(len(names.dictionary), np.int64)
        mine = slice(ends[k], ends[k + 1])
        own[term[mine]] = p[mine]
        own = own[term]
        both = own > 0
        found = _divergence(np.where(both, own, missing), p)
        found[both] -= _divergence(own[both], none[owner[both]])  # counted for all terms of this source below
        levels, times = np.unique(p[mine], return_counts=True)
        values[k] = summed(found) + sum((_divergence(level, none) * n for level, n in zip(levels, times)), np.zeros_like(none))
        values[k] += (len(names.dictionary) - held[k] - held + summed(both)) * _divergence(missing, none)
    one, other = np.nonzero(~np.eye(len(none), dtype=bool))
    lang = pa.repeat(table.column("lang")[0], len(one))
    return pa.table({"lang": lang, "number": one.astype(np.int32), "other": other.astype(np.int32), "value": values[one, other]})


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _term_counts(docs: DataFrame, text_col: str, lang_col: str, source_col: str, id_col: str) -> DataFrame:
    """``lang, source, term, uses, documents``: counts over all documents."""
    rows = identified(docs, id_col, text_col).select(
        "row_id", F.col(f"row.`{text_col}`").alias("text"), _filled(f"row.`{lang_col}`").alias("lang"), _filled(f"row.`{source_col}`").alias("source")
    ).where("text <> ''")
    copies = rows.groupBy("lang", F.sha2(F.col("text").cast("binary"), 256).alias("digest"), "source").agg(F.count("*").alias("copies"), F.min("row_id").alias("row_id"))
    # One document stands for all copies of its text, and brings the text along.
    chosen = copies.groupBy("lang", "digest").agg(F.min("row_id").alias("row_id"), F.collect_list(F.struct("source", "copies")).alias("sources"))
    texts = rows.select("row_id", "text").join(chosen.drop("digest"), "row_id")
    counted = texts.mapInArrow(_counted, "lang string, source string, term string, uses long, documents long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))


def _counted(batches: Batches) -> Batches:
    """Term counts by language and source, summed up as far as memory allows."""
    uses: dict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def held() -> Batches:
        for (lang, source), own in uses.items():
            terms = pa.array(own, pa.binary()).cast(pa.string())
            n = len(own)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.repeat(pa.scalar(lang), n), "source": pa.repeat(pa.scalar(source), n), "term": terms,
                "uses": pa.array(own.values(), pa.int64()), "documents": pa.array(map(documents[lang, source].__getitem__, own), pa.int64()),
            })
        uses.clear()
        documents.clear()

    for batch in batches:
        for at in range(0, len(batch), 500):
            part = batch.slice(at, 500)
            texts = text_of(part, "text").cast(pa.binary())
            for text, lang, sources in zip(texts, part.column("lang").to_pylist(), part.column("sources").to_pylist()):
                terms = _find_terms(text.as_py().translate(_LOWER))
                if len(sources) == 1 and sources[0]["copies"] == 1:
                    key = lang, sources[0]["source"]
                    uses[key].update(terms)
                    documents[key].update(set(terms))
                    continue
                own = Counter(terms)
                for s in sources:
                    key, copies = (lang, s["source"]), s["copies"]
                    uses[key].update({t: n * copies for t, n in own.items()})
                    documents[key].update(dict.fromkeys(own, copies))
            if sum(map(len, uses.values())) > HELD:
                yield from held()
    yield from held()

"""Train per-language n-gram filters on labelled documents and use them to predict the language of any document.

In a large corpus, quotations and label noise make every n-gram appear in every language. A language therefore
*contains* an n-gram only if the n-gram is not rare in it, and not far rarer than in the language that uses it most.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, explode, expr, zeroifnull

from starcast.llm.language.filters import LanguageFilter, bloom_row_indices
from starcast.llm.language.grams import NGrams
from starcast.llm.staging import stage
from starcast.llm.texts import per_text, slices

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
_ROWS_PER_NGRAM = 8
_PAGE_BYTES = 1 << 16
_SLICE_BYTES = 2 << 20


def learn_languages(
    labelled_docs: DataFrame,
    min_share: float = 1e-6,
    min_ratio: float = 0.25,
    max_bytes: int = 32 << 20,
) -> LanguageFilter:
    """Train a ``LanguageFilter`` on the full ``text`` of every row with a non-null ``lang``.

    Duplicate rows are counted each time, and other columns are ignored. A language is included if at least one of its
    texts contains a letter. Empty input yields a filter with no languages.

    Args:
        min_share: minimum relative frequency of an n-gram in a language. Caps each language at ``1 / min_share`` n-grams.
        min_ratio: minimum ratio of that frequency to the n-gram's highest frequency in any language.
        max_bytes: maximum combined size of the filters, which are sent to every task. A limit below their uncapped
            size raises the false positive rate.
    """
    texts = labelled_docs.where("lang IS NOT NULL AND text IS NOT NULL").select(
        col("lang").cast("string"), "text"
    )
    partial_counts = texts.mapInArrow(
        _count_ngrams, "lang string, gram bigint, n bigint"
    )
    counts = stage(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "gram-counts"
    )
    totals = (
        counts.groupBy("lang")
        .agg(F.sum("n").alias("total"))
        .orderBy(desc("total"), "lang")
    )
    totals = totals.limit(MAX_LANGUAGES + 1).toArrow()
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it can hardly name languages"
        )
    if not len(totals):
        return LanguageFilter.of([], np.zeros((0, 1), np.uint8))

    indexed_totals = labelled_docs.sparkSession.createDataFrame(
        totals.append_column("number", [np.arange(len(totals))])
    )
    shares = counts.join(broadcast(indexed_totals), "lang").selectExpr(
        "number", "gram", "n / total AS share"
    )
    ratio = col("share") / F.max("share").over(Window.partitionBy("gram"))
    shares = shares.where(col("share") >= min_share).withColumn("ratio", ratio)
    lang_ngrams = stage(
        shares.where(col("ratio") >= min_ratio).select("number", "gram"),
        "contained-grams",
    )
    return LanguageFilter.of(
        totals["lang"].to_pylist(),
        _build_language_masks(lang_ngrams, (len(totals) + 7) // 8, max_bytes),
    )


def identify_language(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred``, the language containing the largest fraction of a text's n-grams, and that fraction as ``score``.

    Ties are broken by the most training text, then by language name. Texts that are null, empty or have no letters get
    ``und`` with score 0, as do all texts if the model has no languages. Each row is classified independently from its
    full text, so duplicate rows get the same result and empty input yields empty output. Existing columns with the two
    output names are replaced, and all others are preserved.
    """
    labels = pa.array([*model.languages, UNDETERMINED], pa.string())

    def predict(texts: pa.Array) -> pa.Array:
        ngrams = NGrams.of(texts)
        ngram_counts = ngrams.per_text(np.diff(ngrams.offsets))
        scores = np.vstack([model.shares(ngrams, ngram_counts), np.zeros(len(texts))])
        label_indices = np.where(
            ngram_counts > 0, scores.argmax(axis=0), len(model.languages)
        )
        return pa.StructArray.from_arrays(
            [labels.take(label_indices), pa.array(scores.max(axis=0))],
            type=_PREDICTION_TYPE,
        )

    prediction = per_text(predict, _PREDICTION_TYPE, "text", _SLICE_BYTES)
    return docs.withColumns({name: prediction[name] for name in _PREDICTION_TYPE.names})


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate counts map-side, so frequent n-grams and languages emit a few rows per task, not one per text."""
    for batch in batches:
        for lang in batch["lang"].unique():
            partial_counts = []
            for texts in slices(
                batch["text"].filter(pc.equal(batch["lang"], lang)), _SLICE_BYTES
            ):
                ngrams = NGrams.of(texts)
                counts = np.repeat(
                    np.bincount(ngrams.words.codes), np.diff(ngrams.offsets)
                )
                partial_counts.append(
                    _sum_by_ngram(
                        pa.table({"gram": ngrams.hashes.view(np.int64), "n": counts})
                    )
                )
            sums = _sum_by_ngram(pa.concat_tables(partial_counts))
            yield from sums.add_column(
                0, "lang", pa.repeat(lang, len(sums))
            ).to_batches()


def _sum_by_ngram(counts: pa.Table) -> pa.Table:
    sums = counts.group_by("gram", use_threads=False).aggregate([("n", "sum")])
    return pa.table({"gram": sums["gram"], "n": sums["n_sum"]})


def _build_language_masks(
    lang_ngrams: DataFrame, n_masks: int, max_bytes: int
) -> np.ndarray:
    """Build ``LanguageFilter.masks`` from rows of language index (``number``) and n-gram hash (``gram``).

    Executors fill fixed-size pages of the array, which are then assembled on the driver.
    """
    [max_ngrams] = (
        lang_ngrams.groupBy("number").count().agg(zeroifnull(F.max("count"))).first()
    )
    n_rows = 1 << min(
        (_ROWS_PER_NGRAM * max_ngrams).bit_length(),
        max(1, max_bytes // n_masks).bit_length() - 1,
    )

    def fill_page(entries: pa.Table) -> pa.Table:
        page = np.zeros(_PAGE_BYTES, np.uint8)
        page[entries["place"].to_numpy() % _PAGE_BYTES] = entries["mask"]
        return pa.table({"page": entries["page"][:1], "bytes": [page.tobytes()]})

    pages = (
        lang_ngrams.select(
            "number", explode(bloom_row_indices(col("gram"), n_rows)).alias("row")
        )
        .groupBy(expr(f"number div 8 * {n_rows} + row AS place"))
        .agg(expr("bit_or(shiftleft(1, number % 8)) AS mask"))
        .withColumn("page", expr(f"place div {_PAGE_BYTES}"))
        .groupBy("page")
        .applyInArrow(fill_page, "page bigint, bytes binary")
    )
    masks = np.zeros((n_masks * n_rows // _PAGE_BYTES + 1, _PAGE_BYTES), np.uint8)
    for page in pages.collect():
        masks[page.page] = np.frombuffer(page.bytes, np.uint8)
    return masks.ravel()[: n_masks * n_rows].reshape(n_masks, n_rows)

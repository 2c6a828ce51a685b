import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm.queries import BENCHMARK_MATCHES_SQL, benchmark_matches
from starcast.llm.search import Bm25, SignatureIndex
from starcast.llm.search.blocks import IndexBlock, build_block, hash_terms
from starcast.llm.search.scan import TopKScan
from starcast.llm.search.signatures import count_levels_reached
from tests.llm.support import (
    documents,
    id_order,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, table


def generate_zipf_text(seed, n_words):
    """Generate synthetic text with Zipf-like word frequencies, mixed case and varied separators."""
    rng = random.Random(seed)
    words = (
        rng.choice(["w", "W", "É", "é"]) + str(int(rng.paretovariate(0.4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" ", " ", "_", "\n", "\x00", "-- ", "~"]) for word in words
    )


CORPUS = [(i, generate_zipf_text(i, 1 + i * 7 % 300)) for i in range(400)]
CORPUS += [(1000 + i, CORPUS[40][1]) for i in range(30)] + [
    (2000, "w1 " * 70_000),
    *make_edge_case_rows(long_words=20_000),
]
QUERIES = [(i, generate_zipf_text(f"query {i}", 1 + i % 25)) for i in range(40)]
QUERIES += [
    (50, CORPUS[40][1]),
    (51, None),
    (52, ""),
    (53, "unheard-of"),
    (54, generate_text("long", 20_000)),
]
QUERIES += [
    (None, generate_text("twice", 60)),
    (55, "word"),
    (55, "word"),
    (55, "NUL byte no break"),
]


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force_search(corpus, queries, k, k1_tenths=20, b_percent=50):
    term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in corpus if tokenize(text)
    ]
    n_docs = len(term_counts)
    n_tokens = sum(counts.total() for _, counts in term_counts)
    doc_freq = Counter(term for _, counts in term_counts for term in counts)
    query_terms, hits = defaultdict(set), []
    for query_id, text in queries:
        query_terms[query_id].update(tokenize(text))
    for query_id, terms in query_terms.items():
        scored = []
        for doc_id, counts in term_counts:
            length_norm = (
                100 - b_percent + b_percent * counts.total() * n_docs // n_tokens
            )
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
                * (
                    10**9
                    * counts[term]
                    // (1000 * counts[term] + k1_tenths * length_norm)
                )
                for term in terms & counts.keys()
            )
            scored += [(doc_id, score)] * (score > 0)
        scored.sort(key=lambda hit: (-hit[1], id_order(hit[0])))
        hits += [(query_id, rank, *hit) for rank, hit in enumerate(scored[:k], start=1)]
    return Counter(hits)


def search(index, queries, k, **options):
    queries_df = add_conflicting_columns(
        table(index.spark, queries, "query_id bigint, text string")
    )
    queries_df = queries_df.selectExpr(
        "*", "'mine' AS term", "'mine' AS score", "'mine' AS doc_id"
    )
    return Counter(map(tuple, index.search(queries_df, k, **options).collect()))


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    docs = (
        documents(spark, CORPUS)
        .selectExpr("*", "'mine' AS terms", "'mine' AS query_id")
        .repartition(3)
    )
    return SignatureIndex.build(
        docs, str(tmp_path_factory.mktemp("index")), block_bytes=20_000
    )


@pytest.mark.parametrize("k", [1, 10, 1000])
def test_hits_match_brute_force(index, k):
    assert search(index, QUERIES, k) == brute_force_search(CORPUS, QUERIES, k)


@pytest.mark.parametrize("k1_tenths, b_percent", [(12, 100), (0, 0)])
def test_reopened_index_supports_custom_bm25_parameters_and_batching(
    index, k1_tenths, b_percent
):
    reopened = SignatureIndex(index.spark, index.path)
    hits = search(
        reopened, QUERIES, 5, scoring=Bm25(k1_tenths, b_percent), batch_terms=3000
    )
    assert hits == brute_force_search(CORPUS, QUERIES, 5, k1_tenths, b_percent)


def test_term_in_every_document_scores_zero_in_large_corpus(spark, tmp_path):
    corpus = [(i, "all" + " few" * (i % 700 == 1)) for i in range(1400)]
    hits = search(
        SignatureIndex.build(documents(spark, corpus), str(tmp_path)),
        [(1, "all"), (2, "all few")],
        5,
    )
    assert sorted(hit[:3] for hit in hits) == [(2, 1, 1), (2, 2, 701)]


@pytest.mark.parametrize(
    "corpus", [[], [(1, None), (2, " ... ")]], ids=["no rows", "no terms"]
)
def test_empty_index_returns_no_hits(spark, tmp_path, corpus):
    assert not search(
        SignatureIndex.build(documents(spark, corpus), str(tmp_path)), QUERIES[:3], 5
    )


def test_empty_query_set_returns_no_hits(index):
    assert not search(index, [], 5)


def test_signatures_never_underestimate_and_rarely_overestimate_term_frequency():
    texts = [text for _, text in CORPUS if tokenize(text)]
    block = IndexBlock(
        build_block(pa.array(range(len(texts))), pa.array(texts)).to_struct_array()[0]
    )
    term_counts = [
        Counter(tokenize(texts[doc_id])) for doc_id in block.doc_ids.to_pylist()
    ]
    terms = [f"w{i}" for i in range(300)]
    true_levels = count_levels_reached(
        np.array([[counts[term] for counts in term_counts] for term in terms])
    )
    estimated_levels = block.levels(hash_terms(pa.array(terms)))
    assert (estimated_levels >= true_levels).all()
    assert 0 < (estimated_levels > true_levels).mean() < 0.012


def test_score_bounds_prune_most_documents():
    texts = pa.array([generate_zipf_text(i, 150) for i in range(3000)])
    blocks = [
        build_block(pa.array(range(start, start + 1000)), texts[start : start + 1000])
        for start in (0, 1000, 2000)
    ]
    rows = [
        (query, term.encode(), 1000)
        for query in range(20)
        for term in set(tokenize(generate_zipf_text(-query - 1, 20)))
    ]
    queries = pa.table(list(zip(*rows)), names=["query_id", "term", "weight"])
    results = TopKScan(queries, 10, Bm25(), 3000, 3000 * 150).run(blocks)
    assert 20 * 10 <= sum(result.n_rescored for result in results) < 0.05 * 20 * 3000


def test_benchmark_query_matches_reference_sql(spark, data_dir):
    matches = benchmark_matches(spark, data_dir)
    assert matches.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_matches_sql(matches.toArrow(), data_dir, BENCHMARK_MATCHES_SQL)

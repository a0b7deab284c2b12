import random
import re
from itertools import combinations

from pyspark.sql.functions import array, col, explode, lit, posexplode, struct

from shelfrank.llm import line_dedup
from shelfrank.llm.line_dedup import TRIM_CHARS, remove_repeated_lines
from shelfrank.llm.minhash import MinHash, may_be_similar
from shelfrank.plans.scratch import materialize
from tests import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows, settings

JIT_METHOD_SIZE_LIMIT = 8_000


def shingles(line):
    encoded = line.encode("utf-16-le")
    return {
        encoded[offset : offset + 16]
        for offset in range(0, max(len(encoded) - 15, 1), 2)
    }


def jaccard(a, b):
    return len(a & b) / len(a | b)


def deduplicate_lines(texts):
    """Compare all pairs of distinct lines and keep the first line of each connected component."""
    lines = {
        line.strip(TRIM_CHARS) for text in texts for line in (text or "").split("\n")
    } - {""}
    shingle_sets = {line: shingles(line) for line in lines}
    edges = [
        [a, b]
        for a, b in combinations(lines, 2)
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    components = brute_force.components([*([line] for line in lines), *edges])
    seen = set()
    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            if line.strip(TRIM_CHARS) not in seen:
                retained_lines.append(line)
                seen.update(components.get(line.strip(TRIM_CHARS), ()))
        yield None if text is None else "\n".join(retained_lines)


def apply_random_edits(rng, line, num_edits):
    words = line.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = prose(rng, 1)
    return " ".join(words)


def test_near_duplicate_removal_matches_brute_force(spark, large_plans, monkeypatch):
    limits = {
        "FIRST_PIVOTS": 8,
        "MEMBERS_PER_TASK": 4,
        "SIZING_SHARE": 0.5,
        "WINDOW_ROWS": 8,
    }
    for name, value in limits.items():
        monkeypatch.setattr(line_dedup, name, value)
    rng = random.Random(0)
    lines = [prose(rng, 50) for _ in range(8)]
    for _ in range(150):
        lines.append(
            apply_random_edits(rng, rng.choice(lines), rng.choice([0, 1, 1, 2, 4]))
        )
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=6)) for _ in range(50)),
        *EDGE_CASE_TEXTS,
    ]
    docs = create_df(spark, DOCUMENTS_SCHEMA, reversed(list(enumerate(texts))))
    result = remove_repeated_lines(docs)
    assert_same_rows(
        result.select("doc_id", "text"), enumerate(deduplicate_lines(texts))
    )
    assert not uses_python_udf(result)


def test_handles_nulls_duplicate_rows_blank_lines_and_extra_columns(spark, large_plans):
    rows = [
        (2, "b\n\n a\r\nb"),
        (2, "b\n\n a\r\nb"),
        (None, "a"),
        (3, None),
        (4, "a"),
        (5, ""),
    ]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows)
    ).withColumn("lines_kept", lit("x"))
    result = remove_repeated_lines(docs)
    assert result.columns == [*docs.columns, "lines_removed"]
    expected = [
        *[(2, "b\n", 2, 2)] * 2,
        (None, "a", 1, 0),
        (3, None, 0, 0),
        (4, "", 0, 1),
    ]
    assert_same_rows(
        result.select("doc_id", "text", "lines_kept", "lines_removed", "lines"),
        [(*row, "extra") for row in [*expected, (5, "", 1, 0)]],
    )


def test_deduplicates_document_with_many_lines(spark):
    text = "\n".join(str(number % 30_000) for number in range(60_000))
    result = remove_repeated_lines(create_df(spark, DOCUMENTS_SCHEMA, [(1, text)]))
    assert collect_rows(result) == [
        (1, "\n".join(map(str, range(30_000))), 30_000, 30_000)
    ]


def test_pivot_join_codegen_stays_within_jit_method_size_limit(
    spark, large_plans, capsys
):
    minhash, rng = MinHash(), random.Random(2)
    line = prose(rng, 50)
    rows = enumerate([line, apply_random_edits(rng, line, 1), prose(rng, 50)])
    texts = create_df(spark, "line int, text string", rows)
    members = materialize(
        texts.join(minhash.sketch(texts, "text", ["line"]), "line").selectExpr(
            "7L bucket",
            "array(7L) buckets",
            "line",
            "line root",
            "struct(text, sketch) detail",
        )
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        edges = line_dedup._match_to_pivots(
            members, members.filter("line = 0"), 0.8, minhash
        )
        edges.explain("codegen")
        assert collect_rows(edges) == [(1, 0)]
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_lsh_recall_is_high_and_similarity_check_is_exact_near_threshold(spark):
    rng = random.Random(1)
    minhash = MinHash()
    pairs = []
    while len(pairs) < 2_000:
        line = prose(rng, rng.randint(10, 60))
        edited_line = apply_random_edits(rng, line, rng.randint(1, 3))
        if (
            0.76
            <= (similarity := jaccard(shingles(line), shingles(edited_line)))
            < 0.84
        ):
            pairs.append((len(pairs), line, edited_line, similarity >= 0.8))
    pairs_df = create_df(
        spark, "pair int, a string, b string, is_similar boolean", pairs
    )

    lines = pairs_df.filter("is_similar").select("pair", posexplode(array("a", "b")))
    buckets = minhash.sign(lines, "col", ["pair", "pos"]).select(
        "pair", explode("buckets")
    )
    candidates = (
        buckets.groupBy("pair", "col")
        .count()
        .filter("count = 2")
        .select("pair")
        .distinct()
    )
    assert candidates.count() >= 0.99 * sum(pair[3] for pair in pairs)

    for side in "ab":
        sketched = pairs_df.join(minhash.sketch(pairs_df, side, ["pair"]), "pair")
        detail = struct(col(side).alias("text"), "sketch")
        pairs_df = sketched.withColumn(side, detail).drop("sketch")
    assert pairs_df.filter(
        minhash.is_similar("a", "b", 0.8) != col("is_similar")
    ).isEmpty()
    assert pairs_df.filter(col("is_similar") & ~may_be_similar("a", "b", 0.8)).isEmpty()

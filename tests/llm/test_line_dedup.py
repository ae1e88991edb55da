import random
import re

from staytrace.llm import line_dedup, queries
from staytrace.llm.line_dedup import drop_similar_lines
from tests.llm.support import (
    find_connected_components,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    words_of,
)


def shingles(line):
    return {line[start : start + 10] for start in range(max(len(line) - 9, 1))}


def dedup_lines_brute_force(texts):
    lines = list(
        dict.fromkeys(
            line for text in texts for line in text.split("\n") if words_of(line)
        )
    )
    shingle_sets = list(map(shingles, lines))
    labels = find_connected_components(
        len(shingle_sets),
        lambda a, b: 9 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b])),
    )
    unseen_representatives = {line for i, line in enumerate(lines) if labels[i] == i}

    def should_keep(line):
        is_first = line in unseen_representatives
        unseen_representatives.discard(line)
        return is_first or not words_of(line)

    return ["\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def run_line_dedup(spark, texts):
    return drop_similar_lines(documents(spark, texts)).orderBy("doc_id").collect()


def test_keeps_first_line_per_component_without_python_udfs(spark, written_plans):
    line = prose(1, 40)
    emoji_line = "".join(map(chr, range(0x1F600, 0x1F640)))
    texts = [
        f"{line}\n\nshort\n{emoji_line}\n{line}",
        f"own line\n{apply_random_edits(line, 1, 0)}\n \n\nshort\nshorts",
        f"{emoji_line}!",
    ]
    assert [
        (row.text, row.n_lines, row.removed_lines)
        for row in run_line_dedup(spark, texts)
    ] == [
        (f"{line}\n\nshort\n{emoji_line}", 5, [4]),
        ("own line\n \n\nshorts", 6, [1, 4]),
        ("", 1, [0]),
    ]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_large_sparse_clusters_match_brute_force(spark, monkeypatch, no_broadcasts):
    monkeypatch.setattr(line_dedup, "_STRIPE_LINES", 16)
    rng = random.Random(0)
    lines = [
        apply_random_edits(prose(seed % 2, 60), rng.randint(0, 6), seed)
        for seed in range(200)
    ]
    lines += [apply_random_edits(rng.choice(lines), 1, seed) for seed in range(100)] + [
        prose(seed, 30) for seed in range(5, 105)
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join([*lines[start : start + 4], "a footer on every page"])
        for start in range(0, 400, 4)
    ]
    assert [
        row.text for row in run_line_dedup(spark, texts)
    ] == dedup_lines_brute_force(texts)


def test_shuffle_size_is_linear_for_templated_lines(
    spark, monkeypatch, no_broadcasts, shuffled_rows
):
    monkeypatch.setattr(line_dedup, "_STRIPE_LINES", 4)
    rng, template = random.Random(0), prose(0)[:109]
    # These lines are about 70% similar. The only near-duplicate is the variant of the first line appended below.
    lines = [
        template + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=22))
        for _ in range(3000)
    ]
    rows = []
    num_shuffled_rows = shuffled_rows(
        lambda: rows.extend(run_line_dedup(spark, [*lines, lines[0] + "!"]))
    )
    assert [row.doc_id for row in rows if row.removed_lines] == [len(lines)]
    assert num_shuffled_rows < 400 * len(lines)


def test_high_recall_at_threshold_and_no_false_positives(spark):
    rng = random.Random(0)
    lines = [
        "".join(rng.choices("abcdefghijklmnop", k=9 + 5 * (1 + i % 40)))
        for i in range(3000)
    ]
    # A prefix with 80% of a line's shingles is exactly at the similarity threshold; one shingle fewer is below it.
    texts = [
        f"{line}\n{line[: 9 + (len(line) - 9) * 4 // 5 - (i >= 2000)]}"
        for i, line in enumerate(lines)
    ]
    removed_counts = [len(row.removed_lines) for row in run_line_dedup(spark, texts)]
    assert sum(removed_counts[:2000]) >= 0.99 * 2000 and sum(removed_counts[2000:]) == 0


def test_removes_duplicate_lines_from_corpus(spark, typical, corpus):
    rows = queries.fuzzy_line_dedup(spark, typical).collect()
    lines = [line for row in rows for line in row.text.split("\n") if words_of(line)]
    assert len(rows) == corpus.count()
    assert len(lines) == len(set(lines)) > 0.7 * sum(row.n_lines for row in rows)


def test_handles_edge_case_rows(odd):
    result_df = drop_similar_lines(odd)
    assert result_df.columns == [*odd.columns, "n_lines", "removed_lines"]
    expected = [row[:2] for row in make_edge_case_rows()]
    expected[-3] = (None, "")
    assert sorted((row[:2] for row in result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_handles_empty_input(nothing):
    assert drop_similar_lines(nothing).collect() == []

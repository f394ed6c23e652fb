import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)
from wakeline.llm.line_dedup import MinRunLength, delete_repeated_runs


def brute_force(
    texts: list[str], min_length: MinRunLength
) -> list[tuple[str, list[int]]]:
    """Remove repeated runs of lines by checking each run that meets the minimum length against all earlier runs."""
    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank = [index for index, line in enumerate(lines) if line.strip()]
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                run = tuple(lines[index].strip() for index in non_blank[start:end])
                if (
                    len(run) >= min_length.lines
                    or len(split_words(" ".join(run))) >= min_length.words
                ):
                    if run in seen:
                        removed.update(
                            range(non_blank[start], [*non_blank, len(lines)][end])
                        )
                    seen.add(run)
        results.append(
            (
                "\n".join(line for n, line in enumerate(lines) if n not in removed),
                sorted(removed),
            )
        )
    return results


@pytest.mark.parametrize(
    "shortest", [MinRunLength(), MinRunLength(lines=5, words=12), MinRunLength(lines=1)]
)
def test_deletions_match_brute_force(spark, as_if_large, shortest):
    rng = random.Random(1)
    pool = [
        *(
            generate_text(seed, size)
            for seed, size in enumerate((1, 1, 2, 3, 5, 8, 20, 30, 49, 50))
        ),
        "",
        " \r",
    ]
    pool += [f"  {pool[2]}\r", pool[3].upper(), *[pool[0]] * 4]

    def generate_line() -> str:
        return (
            rng.choice(pool) if rng.random() < 0.85 else generate_text(rng.random(), 6)
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 14)))
        for _ in range(300)
    ]
    cleaned = delete_repeated_runs(
        table(spark, reversed(list(enumerate(texts)))), shortest
    )
    assert [
        (row.text, row.removed_lines) for row in sorted(cleaned.collect())
    ] == brute_force(texts, shortest)


def test_handles_edge_case_rows(spark):
    short_lines = "one\ntwo\nthree"
    paragraph = generate_text(1, 60)
    long_text = "\n".join(f"line {index}" for index in range(20_000))
    cases = [
        (None, f"{short_lines}\nlast", "last"),
        (1, short_lines, short_lines),
        (1, short_lines, short_lines),
        (2, None, None),
        (3, "", ""),
        (4, short_lines, ""),
        (5, f"{paragraph}\none\ntwo", f"{paragraph}\none\ntwo"),
        (6, f"new\n{paragraph}\n\nend", "new\nend"),
        (7, "echo\n" * 5_000, "echo"),
        (8, long_text, long_text),
        (9, f"head\n{long_text}\ntail", "head\ntail"),
    ]
    docs = with_clashing_columns(
        table(spark, [case[:2] for case in cases]), "removed_lines"
    )
    cleaned = delete_repeated_runs(docs).collect()
    assert Counter((row.doc_id, row.text) for row in cleaned) == Counter(
        case[::2] for case in cases
    )
    assert preserves_conflicting_columns(cleaned)


def test_handles_empty_input(spark):
    assert delete_repeated_runs(table(spark, [])).collect() == []


def test_rejects_zero_min_run_length():
    with pytest.raises(ValueError):
        MinRunLength(lines=0)

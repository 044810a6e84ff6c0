"""Compare connected components and spelling suggestions with brute-force implementations."""

import random
import re
from collections import Counter

import pytest

from loadledger.operators.components import connected_components
from loadledger.operators.spelling import generate_candidate_pairs, suggest_spellings
from tests.helpers import create_df, collect_rows


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(3000)] + [(5000, 5001 + n) for n in range(2000)]
    edges += [
        (rng.randrange(9000, 9400), rng.randrange(9000, 9400)) for _ in range(250)
    ]
    groups = {}
    for a, b in edges:
        if a != b:
            group_a = groups.setdefault(a, {a})
            group_b = groups.setdefault(b, {b})
            group_a |= group_b
            groups |= dict.fromkeys(group_b, group_a)

    components_df = connected_components(
        create_df(spark, [*edges, (1, 0), (-1, -1)], "x int, y int")
    )

    actual = {}
    for node, component in sorted(collect_rows(components_df)):
        actual.setdefault(component, []).append(node)
    expected = {
        min(group): sorted(group)
        for node, group in groups.items()
        if node == min(group)
    }
    assert {members[0]: members for members in actual.values()} == expected
    assert all(component in members for component, members in actual.items())


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def suggestions_by_brute_force(values):
    counts = Counter(values)
    normalized = {
        value: re.sub(" +", " ", value.lower().strip(" ")) for value in counts
    }
    by_frequency = sorted(counts, key=lambda value: (-counts[value], value))
    for value, count in counts.items():
        distances = (
            (other, edit_distance(normalized[value], normalized[other]))
            for other in by_frequency
        )
        best_match, distance = next(pair for pair in distances if pair[1] <= 2)
        if best_match != value:
            yield value, count, best_match, distance


@pytest.mark.parametrize(
    ("lengths", "count"), [((0, 3, 6, 9), 400), ((39, 42), 120), ((63, 66, 150), 90)]
)
def test_spelling_suggestions(spark, lengths, count):
    rng, alphabet = random.Random(4), "abA é😀"
    names = ["".join(rng.choices("abcé😀", k=length)) for length in lengths]

    def add_typos(name):
        for _ in range(rng.randrange(5)):
            pos = rng.choice([0, len(name), rng.randint(0, len(name))])
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randrange(2) :]
            )
        return name

    values = []
    for _ in range(count):
        values += [add_typos(rng.choice(names))] * rng.randint(1, 3)
    df = create_df(spark, [(value,) for value in [*values, None]], "name string")

    assert sorted(collect_rows(suggest_spellings(df, "name"))) == sorted(
        suggestions_by_brute_force(values)
    )


def test_candidate_pairs_scale_linearly_with_long_common_prefix(spark):
    def count_candidate_pairs(num_names):
        name_expr = "concat(repeat('one long brand ', 5), substr(sha2(string(id), 256), 1, 8)) as form"
        names_df = (
            spark.range(num_names)
            .selectExpr(name_expr)
            .selectExpr("form", "struct(form) as own")
        )
        return generate_candidate_pairs(names_df).count()

    assert count_candidate_pairs(5_000) < 2.2 * count_candidate_pairs(2_500)

"""Tests for alias resolution and typo detection against brute-force reference implementations."""

import random
from itertools import combinations

from ladderlake.operators.aliases import resolve_alias_chains
from ladderlake.operators.names import find_typo_pairs, find_name_variants
from ladderlake.schema import YEARS
from tests.support import make_aliases_df, make_panel_df, collect_sorted


def resolve_alias_chain(aliases: dict[str, str], start: str) -> tuple:
    path = [start]
    while (next_name := aliases.get(path[-1], path[-1])) != path[-1]:
        if next_name in path:
            return start, min(path[path.index(next_name) :]), None, True
        path.append(next_name)
    return start, path[-1], len(path) - 1, False


def test_alias_chains_and_cycles_match_reference_implementation(spark, either_plans):
    rng = random.Random(1)
    aliases = {f"chain {index}": f"chain {index + 1}" for index in range(70)}
    aliases |= {f"loop {index}": f"loop {(index + 7) % 19}" for index in range(19)}
    aliases |= {f"random {index}": f"random {rng.randrange(70)}" for index in range(60)}
    aliases |= {"": "loop 3", "self": "self", "to self": "self"}
    assert collect_sorted(
        resolve_alias_chains(make_aliases_df(spark, aliases))
    ) == sorted(resolve_alias_chain(aliases, name) for name in aliases)


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def test_typo_pairs_match_brute_force_comparison(spark):
    rng = random.Random(2)
    names = {
        "".join(rng.choices("ab\U0001d538", k=rng.randint(0, 4))) for _ in range(150)
    }
    long_name = "".join(rng.choices("xyz", k=200))
    for pos in (0, 62, 63, 64, 65, 127, 128, 199):
        names |= {
            long_name,
            long_name[:pos] + long_name[pos + 1 :],
            long_name[:pos] + "!" + long_name[pos + 1 :],
        }
    years_by_name = {
        name: set(rng.sample(YEARS, rng.choice([1, 1, 2, 5]))) for name in sorted(names)
    } | {long_name: {2015}}
    panel_df = make_panel_df(
        spark,
        [
            (year, name, 1, 5.0)
            for name in years_by_name
            for year in years_by_name[name]
        ],
    )
    assert collect_sorted(find_typo_pairs(panel_df)) == [
        (a, b, len(years_by_name[a]), len(years_by_name[b]))
        for a, b in combinations(sorted(years_by_name), 2)
        if is_one_edit_apart(a, b) and not years_by_name[a] & years_by_name[b]
    ]


def test_name_variants_map_to_spelling_with_most_years(spark):
    variants = ["ÉLAN and Isle", "élan &\tisle "]
    rows = [(2015, name, 1, 5.0) for name in (*variants, "Elan & Isle")]
    rows += [(year, "Élan & Isle", 1, 5.0) for year in (2015, 2016)]
    assert collect_sorted(find_name_variants(make_panel_df(spark, rows))) == [
        (name, "Élan & Isle", 1) for name in variants
    ]

# All keys and passwords in this file are synthetic test data.
import hashlib
import math
import random

import pytest

from panelrisk.llm import queries, randomness
from panelrisk.llm.randomness import ALPHABETS
from tests.rows import table

NON_SECRET_STRINGS = [
    "internationalisationally",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "this_is_a_long_variable_name",
    "usr/local/share/applications",
    "MAXIMUM_NUMBER_OF_CONNECTIONS",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "x1x1x1x1x1x1x1x1x1x1x1x1x1x1",
    "------------------------------",
    "123456789012345678901",
]


@pytest.mark.parametrize("name", ALPHABETS)
@pytest.mark.parametrize("size", [20, 64])
def test_random_strings_rarely_get_small_p_values(name, size):
    rng = random.Random(size)
    alphabet = ALPHABETS[name]
    p_values = [
        randomness.p_value("".join(rng.choices(alphabet, k=size)), alphabet)
        for _ in range(2000)
    ]
    assert sum(p < 0.01 for p in p_values) <= 40


def test_each_randomness_check_detects_its_target_pattern():
    sequential = list(range(16)) * 4
    two_symbols = random.Random(1).choices([0, 15], k=64)
    assert (
        randomness.uniformity(sequential, 16) == 1
        and randomness.uniformity(two_symbols, 16) < 1e-9
    )
    assert randomness.runs(sequential, 16) < 1e-6 < randomness.runs(two_symbols, 16)
    assert randomness.serial(sequential, 16) < 1e-6


@pytest.mark.parametrize(
    ("freedom", "critical"), [(1, 3.8415), (2, 5.9915), (15, 24.9958), (60, 79.0819)]
)
def test_chi_squared_tail_matches_published_critical_values(freedom, critical):
    assert math.isclose(
        randomness.chi_squared_tail(critical, freedom), 0.05, rel_tol=1e-3
    )


def test_infers_encoding_with_smallest_matching_alphabet():
    expected = {
        "0a": "hex",
        "Z2": "base32",
        "Z1": "base36_upper",
        "z1": "base36",
        "zz": "base62",
        "+a": "base64",
    }
    expected |= {"_a": "base64url", "12": None, "+_": None}
    assert {value: randomness.infer_encoding(value) for value in expected} == expected

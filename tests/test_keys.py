"""Address keys: the worked cases of both sides and the normalized form."""

import pytest

from parcelpoint.functions.keys import normalized_permit_key, normalized_site_key, permit_key, site_key

PERMIT = "addr_number string, pre_dir string, street string, post_dir string, city string, zip string"
SITE = "house long, unit string, pre_dir string, street string, suffix_dir string, community string, zip string"


@pytest.mark.parametrize(
    "row, key",
    [
        (("12", None, "OAK", None, "ELM", "32001"), "12-OAK-ELM32001"),
        (("12", " N ", "OAK", None, "ELM", "32001"), "12--NOAK-ELM32001"),
        (("12", None, "OAK", "E", "ELM", "32001"), "12-OAK--EELM32001"),
        (("12", "  ", "OAK", None, "ELM", "32001"), "12-OAK-ELM32001"),
        (("12", None, "OAK", None, "ELM", None), "12-OAK-ELM99999"),
        (("12", None, "OAK", None, "ELM", "  "), "12-OAK-ELM99999"),
        (("12", "\tN", "OAK", None, "ELM", "32001"), "12--\tNOAK-ELM32001"),
        ((None, None, None, None, None, None), "--99999"),
        ((" 12A", None, "oak ", None, "ELM", "32001-1234"), " 12A-oak -ELM32001-1234"),
    ],
)
def test_permit_key(spark, row, key):
    assert spark.createDataFrame([row], PERMIT).select(permit_key()).first()[0] == key


@pytest.mark.parametrize(
    "row, key",
    [
        ((12, None, None, "OAK", None, "ELM", "32001"), "12-OAK-ELM32001"),
        ((12, None, "N", "OAK", None, "ELM", "32001"), "12--NOAK-ELM32001"),
        ((12, "2B", "N", "OAK", None, "ELM", "32001"), "12--2B-NOAK-ELM32001"),
        ((12, "N", None, "OAK", None, "ELM", "32001"), "12--NOAK-ELM32001"),
        ((12, None, None, "OAK", "E", "ELM", "32001"), "12-OAK--EELM32001"),
        ((12, None, None, "OAK", None, "ELM", None), None),
        ((None, None, None, "OAK", None, "ELM", "32001"), None),
        ((12, None, None, None, None, "ELM", "32001"), None),
        ((12, None, None, "OAK", None, "C" * 60, "32001"), "12-OAK-" + "C" * 50 + "32001"),
    ],
)
def test_site_key(spark, row, key):
    assert spark.createDataFrame([row], SITE).select(site_key()).first()[0] == key


def test_normalized_keys_ignore_case_and_spacing(spark):
    p = spark.createDataFrame([("12", " n ", "oak   st", None, " elm", "32001-1234")], PERMIT)
    s = spark.createDataFrame([(12, None, "N", "OAK ST", None, "ELM", "32001")], SITE)
    assert p.select(normalized_permit_key()).first()[0] == s.select(normalized_site_key()).first()[0]
    blank = spark.createDataFrame([("12", None, "OAK", None, "ELM", " ")], PERMIT)
    assert blank.select(normalized_permit_key()).first()[0] == "12-OAK-ELM99999"

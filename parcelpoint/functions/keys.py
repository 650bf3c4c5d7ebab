"""Composite address keys that join permits to address points.

A key is ``number-[-pre]street-[-post]city zip``: the house number, a dash,
the optional pre-direction, the street, a dash, the optional post-direction,
then the city and zip glued on. Both sides must build byte-identical text
for a match, so the rules differ on purpose:

* the permit side never yields NULL: missing parts become empty text and a
  blank zip becomes ``99999``;
* the site side yields NULL when house, street, community or zip is
  missing, so incomplete sites never match, and it includes the unit.

Only spaces count as blank (tabs do not), only directions and units are
trimmed, and nothing is case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zip used on the permit side when the permit has none.
MISSING_ZIP = "99999"

# Longest community and zip text the site layer keeps.
SITE_TEXT_WIDTH = 50


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _has_text(c: Column) -> Column:
    """True when ``c`` holds a character other than space (NULL-safe, never NULL)."""
    return F.coalesce(F.length(F.trim(c)) > 0, F.lit(False))


def opt_part(c: Column | str) -> Column:
    """``-`` plus the trimmed value, or empty text when NULL or only spaces."""
    c = _col(c)
    return F.when(_has_text(c), F.concat(F.lit("-"), F.trim(c))).otherwise(F.lit(""))


def permit_key(
    addr_number: Column | str = "addr_number",
    pre_dir: Column | str = "pre_dir",
    street: Column | str = "street",
    post_dir: Column | str = "post_dir",
    city: Column | str = "city",
    zip_code: Column | str = "zip",
) -> Column:
    """Permit-side address key; never NULL."""
    z = _col(zip_code)
    return F.concat(
        F.coalesce(_col(addr_number), F.lit("")),
        F.lit("-"),
        opt_part(pre_dir),
        F.coalesce(_col(street), F.lit("")),
        F.lit("-"),
        opt_part(post_dir),
        F.coalesce(_col(city), F.lit("")),
        F.when(_has_text(z), z).otherwise(F.lit(MISSING_ZIP)),
    )


def site_key(
    house: Column | str = "house",
    unit: Column | str = "unit",
    pre_dir: Column | str = "pre_dir",
    street: Column | str = "street",
    suffix_dir: Column | str = "suffix_dir",
    community: Column | str = "community",
    zip_code: Column | str = "zip",
) -> Column:
    """Site-side address key; NULL when house, street, community or zip is NULL."""
    return F.concat(
        _col(house).cast("string"),
        F.lit("-"),
        opt_part(unit),
        opt_part(pre_dir),
        _col(street),
        F.lit("-"),
        opt_part(suffix_dir),
        F.substring(_col(community), 1, SITE_TEXT_WIDTH),
        F.substring(_col(zip_code), 1, SITE_TEXT_WIDTH),
    )


def normalized_part(c: Column | str) -> Column:
    """Upper-cased, trimmed, inner runs of spaces collapsed to one."""
    return F.regexp_replace(F.trim(F.upper(_col(c))), " {2,}", " ")


def _zip5(c: Column | str) -> Column:
    return F.substring(normalized_part(c), 1, 5)


def normalized_permit_key(
    addr_number: Column | str = "addr_number",
    pre_dir: Column | str = "pre_dir",
    street: Column | str = "street",
    post_dir: Column | str = "post_dir",
    city: Column | str = "city",
    zip_code: Column | str = "zip",
) -> Column:
    """Permit key over normalized parts, for a second-chance match that ignores case and spacing."""
    return permit_key(
        normalized_part(addr_number),
        normalized_part(pre_dir),
        normalized_part(street),
        normalized_part(post_dir),
        normalized_part(city),
        _zip5(zip_code),
    )


def normalized_site_key(
    house: Column | str = "house",
    unit: Column | str = "unit",
    pre_dir: Column | str = "pre_dir",
    street: Column | str = "street",
    suffix_dir: Column | str = "suffix_dir",
    community: Column | str = "community",
    zip_code: Column | str = "zip",
) -> Column:
    """Site key over normalized parts; still NULL when a required part is NULL."""
    return site_key(
        _col(house),
        normalized_part(unit),
        normalized_part(pre_dir),
        normalized_part(street),
        normalized_part(suffix_dir),
        normalized_part(community),
        _zip5(zip_code),
    )

"""Every query with a SQL statement of its result gives the same rows as that SQL.

Run on the sf0.01 tables and on the small ``odd`` tables, which hold nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from innkeep import queries
from tests.compare import PACKAGE, assert_same, sql_for
from tests.conftest import data_root

NAMES = sorted(p.stem for p in PACKAGE.glob("*/*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, folder, name):
    path = str(data_root() / folder)
    df = getattr(queries, name)(spark, path)
    assert_same(df, path, sql_for(name))

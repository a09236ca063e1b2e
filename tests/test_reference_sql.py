"""Every query that has reference SQL beside it equals that SQL run by DuckDB."""

from __future__ import annotations

import pytest
from compare import diff, duck

from textlake.plans import job, keywords, markets, models, reports, streams, text, wording

CASES = [
    (mod, const[: -len("_SQL")].lower(), const)
    for mod in (reports, text, models, job, streams, markets, wording, keywords)
    for const in sorted(n for n in dir(mod) if n.endswith("_SQL") and not n.startswith("_"))
]


@pytest.fixture(scope="module")
def connections(sf001, odd):
    return {"sf001": duck(sf001), "odd": duck(odd)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("mod, name, const", CASES, ids=[c[1] for c in CASES])
def test_query_equals_reference_sql(spark, request, connections, which, mod, name, const):
    folder = request.getfixturevalue(which)
    n, missing, extra, n_missing, n_extra = diff(getattr(mod, name)(spark, folder), connections[which], getattr(mod, const))
    assert n > 0
    assert (n_missing, n_extra) == (0, 0), (missing, extra)

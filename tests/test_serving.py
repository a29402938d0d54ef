import pytest
from ranklane.plans import serving
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_towers_match_relational_sql(spark, request, tables):
    from ranklane.operators import retrieval as rt

    root = request.getfixturevalue(tables)
    con = duck(root)
    assert_matches(serving.embed_users(spark, root), con, rt.EMBED_USERS_SQL, tol=1e-6)
    assert_matches(serving.embed_items(spark, root), con, rt.EMBED_ITEMS_SQL, tol=1e-6)
    assert_matches(serving.embedding_candidates(spark, root), con, rt.EMBEDDING_CANDIDATES_SQL, tol=1e-6)

"""Tables stored on the way live as long as a result may need them."""

import pytest

from tickweave.llm.stages import stored, stored_until_done


def test_stored_tables_go_only_with_their_own_job(spark):
    early = stored(spark.range(3), "early")
    with stored_until_done(spark):
        outer = stored(spark.range(4), "outer")
        with stored_until_done(spark):
            inner = stored(spark.range(5), "inner")
            assert inner.count() == 5
        assert outer.count() == 4
        with pytest.raises(Exception, match="not exist|NOT_EXIST"):
            inner.collect()
    assert early.count() == 3
    with pytest.raises(Exception, match="not exist|NOT_EXIST"):
        outer.collect()

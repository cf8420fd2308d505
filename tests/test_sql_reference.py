"""Jobs whose result SQL can state, compared with DuckDB over the same tables."""

import pytest

from marketlab.operators import bars as bar_ops
from marketlab.operators import daily_returns as return_ops
from marketlab.operators import sentiment as sentiment_ops
from marketlab.operators import trades as trade_ops
from marketlab.plans import bars, returns, sentiment
from tests.compare import assert_same_rows, duck

CASES = [
    (bars.trade_clean, trade_ops.CLEAN_PRINTS_SQL),
    (bars.trade_daily_vwap, trade_ops.DAILY_VWAP_SQL),
    (bars.trade_late_prints, trade_ops.LATE_PRINTS_SQL),
    (bars.trade_time_grid, bar_ops.TIME_GRID_SQL),
    (bars.trade_asof_grid, bar_ops.ASOF_GRID_SQL),
    (bars.bar_trade_counts, bar_ops.BAR_TRADE_COUNTS_SQL),
    (bars.bar_volume, bar_ops.BAR_VOLUME_SQL),
    (bars.bar_volume_aligned, bar_ops.BAR_VOLUME_ALIGNED_SQL),
    (returns.daily_returns, return_ops.DAILY_RETURNS_SQL),
    (sentiment.returns_unpivot, return_ops.RETURNS_UNPIVOT_SQL),
    (sentiment.post_dedup, sentiment_ops.POST_COPIES_SQL),
    (sentiment.post_language_filter, sentiment_ops.ENGLISH_POSTS_SQL),
    (sentiment.post_dates, sentiment_ops.POST_DATES_SQL),
    (sentiment.lexicon_build, sentiment_ops.LEXICON_SQL),
    (sentiment.company_tags, sentiment_ops.COMPANY_TAGS_SQL),
    (sentiment.mention_daily_counts, sentiment_ops.MENTION_DAILY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_tables", "odd_tables"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    got = job(spark, folder).toPandas()
    want = duck(folder, sql)
    assert_same_rows(got, want, list(got.columns))

"""Statistical analysis of the two split tests: significance, sample ratio checks and uplift by audience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.functions.dates import start_of_day
from shoptrail.models import bootstrap, lander_effect, uplift
from shoptrail.operators import split_tests
from shoptrail.operators.sessions import with_order_totals
from shoptrail.operators.visitors import with_returning_flag
from shoptrail.settings import STUDY, SplitTest, Study
from shoptrail.sources.shop import Shop, SourceLike


def _get_participant_outcomes(shop: Shop, *tests: SplitTest) -> DataFrame:
    return with_order_totals(
        split_tests.get_participants(shop.sessions, shop.views, *tests), shop.orders
    )


def split_test_significance(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Check whether each test's conversion lift is statistically significant."""
    tests = study.landing_test, study.billing_test
    return split_tests.compute_significance(
        _get_participant_outcomes(Shop(spark, source), *tests), tests
    )


def split_test_balance(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Check each test for sample ratio mismatch and count sessions exposed to both variants, by device."""
    shop = Shop(spark, source)
    tests = study.landing_test, study.billing_test
    return split_tests.check_sample_ratio(
        split_tests.get_participants(shop.sessions, shop.views, *tests)
    )


def billing_test_running_lift(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return the billing test's cumulative lift in revenue per session, and its uncertainty, by day."""
    return split_tests.compute_cumulative_lift(
        _get_participant_outcomes(Shop(spark, source), study.billing_test),
        study.billing_test,
    )


def billing_lift_interval(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return a 95% bootstrap confidence interval for the billing test's lift in revenue per session."""
    return bootstrap.bootstrap_lift_interval(
        _get_participant_outcomes(Shop(spark, source), study.billing_test)
    )


def adjusted_lander_effect(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Estimate the new landing page's effect on the odds of an order, adjusted for device and weekend traffic."""
    return lander_effect.estimate_adjusted_effect(
        _get_participant_outcomes(Shop(spark, source), study.landing_test)
    )


def billing_uplift_targeting(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Return each session after the billing test with its audience's uplift from the new page and the page to show."""
    shop = Shop(spark, source)
    test = study.billing_test
    sessions = shop.sessions
    post_test_sessions = sessions.filter(
        col("created_at") >= start_of_day(test.day_after)
    )
    return uplift.choose_pages(
        with_returning_flag(_get_participant_outcomes(shop, test), sessions),
        with_returning_flag(post_test_sessions, sessions),
        test,
    )


def billing_targeting_value(
    spark: SparkSession, source: SourceLike, study: Study = STUDY
) -> DataFrame:
    """Compare revenue from targeting the billing page by audience with a single-page policy, on held-out sessions."""
    shop = Shop(spark, source)
    return uplift.cross_validate_policies(
        with_returning_flag(
            _get_participant_outcomes(shop, study.billing_test), shop.sessions
        )
    )

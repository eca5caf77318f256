"""Test checkpoint settings for jobs that share a Spark session."""

from contextlib import ExitStack

from slopewise.llm import frames
from tests.support import settings


def test_session_settings_are_restored_only_after_last_overlapping_checkpoint(spark):
    def get_conf_values():
        return {spark.conf.get(name) for name in frames._CHECKPOINT_SETTINGS}

    with settings(spark, dict.fromkeys(frames._CHECKPOINT_SETTINGS, "false")):
        with ExitStack() as first_write, ExitStack() as second_write:
            first_write.enter_context(frames._checkpoint_settings(spark))
            second_write.enter_context(frames._checkpoint_settings(spark))
            first_write.close()
            assert get_conf_values() == {"true"}
        assert get_conf_values() == {"false"}

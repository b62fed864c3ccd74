import pytest

from cairnway.session import setting_held

LOCAL_SHUFFLE_READER_CONF = "spark.sql.adaptive.localShuffleReader.enabled"


@pytest.mark.parametrize("own", [None, "true"])
def test_overlapping_conf_overrides_restore_original_after_last_exit(spark, own):
    session = spark.newSession()
    if own:
        session.conf.set(LOCAL_SHUFFLE_READER_CONF, own)
    first_override, second_override = (
        setting_held(session, LOCAL_SHUFFLE_READER_CONF, "false") for _ in range(2)
    )
    first_override.__enter__()
    with pytest.raises(KeyError), second_override:
        first_override.__exit__(None, None, None)
        assert session.conf.get(LOCAL_SHUFFLE_READER_CONF) == "false"
        raise KeyError
    assert session.conf.get(LOCAL_SHUFFLE_READER_CONF, None) == own

from datetime import datetime, timedelta, timezone

import pytest

from holdshelf import DEFAULT_POLICY, HoldsPolicy


def test_timezone_aware_as_of_is_converted_to_utc():
    local_time = datetime(2020, 1, 1, 8, tzinfo=timezone(timedelta(hours=-4)))
    assert DEFAULT_POLICY.at(local_time).as_of == datetime(2020, 1, 1, 12)


def test_toml_config_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "policy.toml"
    path.write_text(
        'unfilled_days = 30\nexcluded_materials = ["x"]\n[ratio_thresholds]\na = 2\n'
    )
    expected = HoldsPolicy(
        unfilled_days=30, excluded_materials=("x",), ratio_thresholds={"a": 2}
    )
    assert HoldsPolicy.from_toml(path) == expected


@pytest.mark.parametrize("threshold", [0, -1, 2.5])
def test_thresholds_must_be_positive_integers(threshold):
    with pytest.raises(ValueError, match="threshold"):
        HoldsPolicy(ratio_thresholds={"a": threshold})

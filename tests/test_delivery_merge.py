"""Tests for the anti join used to merge delivered files into stored readings."""

from rigline.plans import updates
from rigline.sources.tables import FILE_KEY


def test_anti_join_uses_only_replaced_file_keys(spark, odd_dir, monkeypatch):
    anti_join_keys = []
    original_attach = updates.attach

    def attach_spy(df, other, key, how):
        if how == "left_anti":
            anti_join_keys.extend(map(tuple, other.select(*FILE_KEY).collect()))
        return original_attach(df, other, key, how)

    monkeypatch.setattr(updates, "attach", attach_spy)
    report = updates.recorder_delivery_merge(spark, odd_dir).collect()
    assert {"added", "replaced"} <= {row.action for row in report}
    assert set(anti_join_keys) == {
        (row.machine, row.src_file) for row in report if row.action == "replaced"
    }

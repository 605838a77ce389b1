"""Work folders live under the shared checkpoint folder named by the session."""

from __future__ import annotations

from deskpulse.session import checkpoint_root, new_work_dir


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/deskpulse/job/") and second.startswith(f"{root}/deskpulse/job/")

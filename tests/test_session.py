"""Session helpers: work folders under the shared folder, ."""

from stratum.session import shared_dir, work_dir


def test_work_dirs_are_new_folders_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(base + "/") and b.startswith(base + "/")

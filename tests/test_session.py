from quayside.session import checkpoint_root, scratch, table_name


def test_scratch_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = scratch(spark, "job one"), scratch(spark, "job one")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert table_name("x") != table_name("x")

"""The command line lists every job and runs one."""

from kirana.__main__ import main
from kirana.jobs import all_jobs


def test_every_job_is_listed(capsys):
    assert main(["list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(all_jobs())
    assert {"revenue_by_status", "price_tier", "commit_order_batches", "co_purchase_pairs"} <= listed


def test_unknown_job_is_refused(small_dir):
    assert main(["run", "no_such_job", small_dir]) == 2

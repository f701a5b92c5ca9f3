"""The job runner as a command, in its own process and session."""

import os
import subprocess
import sys
import tempfile

from tests.conftest import data

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_monthly_load_command_reports_profile_and_exit_status():
    cwd = tempfile.mkdtemp(prefix="turfstat-cli-")
    env = dict(os.environ, PYTHONPATH=REPO)
    out = subprocess.run([sys.executable, "-m", "turfstat", "monthly-load", "--base", data("sf0.01"),
                          "--report", "paid_invoices_by_route", "--as-of", "2024-04-02", "--database", "cli_test"],
                         cwd=cwd, env=env, capture_output=True, text=True, timeout=600)
    assert out.returncode in (0, 1), out.stderr[-2000:]
    assert "loaded rows:" in out.stdout
    missing_fail = "-> fail" in out.stdout
    assert (out.returncode == 1) == missing_fail

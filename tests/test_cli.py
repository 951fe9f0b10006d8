"""The five-question command line."""

import os
import subprocess
import sys

from encore.cli import main

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_missing_path_exits_with_status_one():
    assert main([]) == 1


def test_runs_the_questions_on_a_csv_folder(scratch):
    os.makedirs(f"{scratch}/plays")
    with open(f"{scratch}/plays/part-1.csv", "w") as handle:
        for user in range(1, 4):
            for song in range(1, 13):
                handle.write(f"{user},{song},{(user + song) % 5 + 1}\n")
        handle.write("\n9,99\n")
    run = subprocess.run(
        [sys.executable, "-m", "encore.cli", f"{scratch}/plays"],
        cwd=REPO, capture_output=True, text=True, timeout=600,
    )
    assert run.returncode == 0, run.stderr[-2000:]
    lines = run.stdout.splitlines()
    assert "Q1 lines: 38" in lines and "Q1 rows: 37" in lines
    assert any(line.startswith("Q3 ") for line in lines)
    assert any(line.startswith("Q6 ") for line in lines)
    missing = subprocess.run(
        [sys.executable, "-m", "encore.cli", f"{scratch}/nothing-here"],
        cwd=REPO, capture_output=True, text=True, timeout=600,
    )
    assert missing.returncode == 1

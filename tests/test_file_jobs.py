"""File jobs: outputs, rejects, refusal to overwrite, report order and restarts."""

import glob
import json
import os

import pytest
from conftest import adjacency

from surfrank.operators import rank as R
from surfrank.sources import adjacency as A

FEEDER = ["A>B,C", "B>C", "C>A", "D>C", "", "lonely"]


def read_text_files(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_command_line_jobs(spark, scratch_dir):
    from surfrank.__main__ import main

    src = os.path.join(scratch_dir, "in.txt")
    with open(src, "w", encoding="utf-8") as fh:
        fh.write("A\tB,C\nB\tC\nC\tA\nD\tC\nbad\n")
    assert main(["rank-files", src, os.path.join(scratch_dir, "prune")]) == 0
    assert read_text_files(os.path.join(scratch_dir, "prune", "report")) == [
        "(C,1.2638393134)",
        "(A,1.2528717283)",
        "(B,0.6801633626)",
    ]
    assert main(["build-graph", src, os.path.join(scratch_dir, "built")]) == 0
    state = os.path.join(scratch_dir, "built", "state")
    assert main(["resume-ranking", state, os.path.join(scratch_dir, "resume"), "--from-step", "0"]) == 0
    report = glob.glob(os.path.join(scratch_dir, "resume", "report", "attempt-*"))
    assert len(report) == 1 and len(os.listdir(os.path.dirname(report[0]))) == 2  # the report and its marker
    assert read_text_files(report[0]) == [
        "(C,1.5700342354)",
        "(A,1.5002175292)",
        "(B,0.7797482354)",
        "(D,0.1500000000)",
    ]


def single_steps(lines, last):
    """The states after steps 1 to ``last``, each made from the one before."""
    state, found = R.G.init_ranks(A.parse_adjacency_lines(lines)), {}
    for k in range(1, last + 1):
        state = R.step_keep(state).localCheckpoint()
        found |= {(k, r.page): (pytest.approx(r.rank), r.links) for r in state.collect()}
    return found


# Repeated pages, an empty list, and pages named only by a list that is lost in the first step.
REPEATED = ["A>B,C", "A>B,Z", "B>C", "C>A", "D>C", "E>", "C>A,Q"]


def only_one_step_with_names(monkeypatch):
    steps = []
    monkeypatch.setattr(R, "step_keep", lambda *a, step=R.step_keep: steps.append(1) or step(*a))
    return steps


def test_history_equals_single_steps_and_shuffles_lists_once(spark, monkeypatch):
    lines = adjacency(spark, REPEATED)
    expected = single_steps(lines, 3)
    steps = only_one_step_with_names(monkeypatch)
    rows = R.rank_history(A.parse_adjacency_lines(lines), 3).where("iteration > 0").collect()
    assert {(r.iteration, r.page): (r.rank, r.links) for r in rows} == expected and len(rows) == len(expected)
    assert len(steps) == 1

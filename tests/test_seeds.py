"""Seed CSV loading: declared types, strict header, failures replace nothing."""

import datetime as dt
import os
import tempfile

import pytest

from adoptlens import schemas
from adoptlens.sinks.warehouse import Warehouse
from adoptlens.sources.seeds import SeedError, load_seed
from adoptlens.storage import fresh_dir, unique_name


def write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="seed-")
    with open(os.path.join(folder, "seed.csv"), "w", newline="") as fh:
        fh.write(text)
    return folder


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, fresh_dir(spark, "seeds"), unique_name("seedtest"))


def test_loads_without_final_newline_and_keeps_64_bit_counts(spark, wh):
    path = write("day,domain,messages\n2021-04-02,vellumtrace,0\n2021-04-03,Vellumspec,5000000000")
    rows = sorted(tuple(r) for r in load_seed(spark, path, schemas.CHAT_HISTORY, wh,
                                              "chat_history").collect())
    assert rows == [(dt.date(2021, 4, 2), "vellumtrace", 0),
                    (dt.date(2021, 4, 3), "Vellumspec", 5000000000)]
    assert wh.read("chat_history").schema == schemas.CHAT_HISTORY


def test_empty_fields_load_as_null(spark, wh):
    path = write("day,project,stars\n2021-04-02,,\n,Owner/Repo,3\n")
    rows = sorted(load_seed(spark, path, schemas.STAR_HISTORY, wh, "star_history").collect(),
                  key=lambda r: str(r))
    assert [tuple(r) for r in rows] == [(None, "Owner/Repo", 3), (dt.date(2021, 4, 2), None, None)]


#: Field texts as they stand in a file, and the values they mean; made up for the test.
QUOTED = {'""': "", '"a,b"': "a,b", '"say ""hi"""': 'say "hi"', '"two\nlines"': "two\nlines", '"a"",b"': 'a",b',
          '" x "': " x ", "back\\slash": "back\\slash", '"back\\"': "back\\", "": None}


@pytest.mark.parametrize("final", ["", "\n"])
def test_quoted_text(spark, wh, final):
    lines = [f"2021-04-02,{text},{i}" for i, text in enumerate(QUOTED)]
    path = write("\n".join(["day,domain,messages", *lines]) + final)
    got = load_seed(spark, path, schemas.CHAT_HISTORY, wh, "chat_history")
    assert [r.domain for r in got.orderBy("messages").collect()] == list(QUOTED.values())


@pytest.mark.parametrize("text", [
    "",                                                   # no header at all
    "day,messages,domain\n2021-04-02,0,vellumtrace",      # reordered header
    "day,workspace,messages\n2021-04-02,vellumtrace,0",   # renamed column
    "Day,domain,messages\n2021-04-02,vellumtrace,0",      # other case
    "day,domain,messages\n2021-02-30,vellumtrace,0",      # no such date
    "day,domain,messages\n04/02/2021,vellumtrace,0",      # not ISO
    "day,domain,messages\n2021-04-02,vellumtrace,1.5",    # not an integer
    "day,domain,messages\n2021-04-02,vellumtrace,x",      # not a number
    "day,domain,messages\n2021-04-02,vellumtrace,99999999999999999999",  # beyond BIGINT
])
def test_malformed_seed_fails_and_replaces_nothing(spark, wh, text):
    good = write("day,domain,messages\n2021-04-02,vellumtrace,7")
    load_seed(spark, good, schemas.CHAT_HISTORY, wh, "chat_history")
    with pytest.raises(SeedError):
        load_seed(spark, write(text), schemas.CHAT_HISTORY, wh, "chat_history")
    assert [tuple(r) for r in wh.read("chat_history").collect()] == [
        (dt.date(2021, 4, 2), "vellumtrace", 7)]

"""Decoders that hang, crash or raise, and a run folder, all made up for the test."""

import csv
import os
import signal
import time

from acervo.operators.decoders import decode_files, joined_pages
from acervo.operators.triage import triage

BODY = b"%PDF-1.4 /Type /Page /Root " + b"x" * 200


def hanging(content):
    if content.endswith(b"A"):
        time.sleep(60)


def crashing(content):
    if content.endswith(b"B"):
        os.kill(os.getpid(), signal.SIGKILL)


def raising(content):
    if content.endswith(b"C"):
        raise ValueError("damaged: all of it")
    return [] if content.endswith(b"D") else None


def last(content):
    return (["1", "a long second page"], [f" file {chr(content[-1])}, page 1"])


DECODERS = [("hanging", hanging), ("crashing", crashing), ("raising", raising), ("last", last)]


def test_bad_decoders_are_misses(spark):
    files = spark.createDataFrame([(c, BODY + c.encode()) for c in "ABCD"], "path string, content binary").coalesce(1)
    got = {r.path: r for r in decode_files(files, DECODERS, seconds=1).collect()}
    assert {p: r.joined for p, r in got.items()} == {c: f"file {c}, page 1 a long second page" for c in "ABCD"}
    errors = {p: [t.erro for t in r.tentativas] for p, r in got.items()}
    assert errors == {
        "A": ["no result within 1 seconds", None, None, None], "B": [None, "the decoder ended its process", None, None],
        "C": [None, None, "damaged: all of it", None], "D": [None] * 4,
    }
    none = decode_files(files, DECODERS[1:2]).filter("path = 'A'").first()
    assert none.metodo is None and len(none.tentativas) == 1


def test_pages_are_joined_like_those_of_recorded_methods():
    assert joined_pages(None) is None and joined_pages([" ", None]) is None and joined_pages(([], None)) is None
    assert joined_pages((["short", None, "a page of some length"], ["other", "b", "c", "d"])) == "other b a page of some length"

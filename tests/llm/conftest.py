"""Corpus directory fixture, parametrized over the sample data and a small edge-case dataset."""

from __future__ import annotations

import pytest


@pytest.fixture(params=["sample_tables", "odd_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)

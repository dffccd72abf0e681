"""Inputs shared by the jobs: the clean events, the panels and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitecast.config import Params
from sitecast.operators import events as ev
from sitecast.operators import features as ft
from sitecast.operators import panel as pn
from sitecast.sources.tables import materialize, read_table

INCIDENTS = "incident_events"


def raw_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, INCIDENTS)


def clean_events(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """The clean event table, as a lazy plan over the raw log."""
    return ev.prepare_events(raw_incidents(spark, tables_dir), params)


def sparse_panel(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    return pn.sparse_panel(clean_events(spark, tables_dir, params))


def panels(spark: SparkSession, tables_dir: str, params: Params = Params()) -> tuple[DataFrame, DataFrame, list[int]]:
    """(sparse panel, dense panel, grid years). The sparse panel is checkpointed
    once and both the year list and the dense panel are read from it."""
    sparse = materialize(sparse_panel(spark, tables_dir, params))
    years = pn.observed_years(sparse)
    return sparse, pn.fill_gaps(sparse, years), years


def feature_table(spark: SparkSession, tables_dir: str, params: Params = Params()) -> DataFrame:
    """The sanitised feature table (keys, target and 66 features), lazily over the
    checkpointed sparse panel."""
    _, dense, _ = panels(spark, tables_dir, params)
    return ft.build_features(dense, params)

"""New sites from a zoning CSV, checked from the centres on."""

from __future__ import annotations

import glob
import json
import uuid

import numpy as np
import pytest

from siterank.config import output_path
from siterank.operators import scoring as S
from siterank.plans.feeds import listings
from siterank.plans.siting import sites_from_zoning_csv
from siterank.sources.tables import read_table


@pytest.fixture()
def csv_file(spark, odd):
    path = output_path(spark, f"{uuid.uuid4().hex}.csv")
    read_table(spark, odd, "zoning_parcels").write.option("header", "true").option("escape", '"').csv(path)
    return path


def test_a_file_without_rows_or_columns_is_an_error(spark, odd, csv_file):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        sites_from_zoning_csv(spark, csv_file + ".missing", odd)
    table = spark.read.option("header", "true").csv(csv_file)
    table.drop("SHAPE_Len").limit(3).write.option("header", "true").csv(csv_file + ".narrow")
    with pytest.raises(ValueError, match="SHAPE_Len"):
        sites_from_zoning_csv(spark, csv_file + ".narrow", odd)
    table.limit(0).coalesce(1).write.option("header", "true").csv(csv_file + ".empty")
    with pytest.raises(ValueError, match="no rows|lacks"):
        sites_from_zoning_csv(spark, csv_file + ".empty", odd)

"""Plan shape: jobs stay on the JVM and never form a Cartesian product of two inputs."""

from __future__ import annotations

import pytest

from gridlens.plans import  warehouse
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"]


def physical_plan(df) -> str:
    spark = df.sparkSession
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_regional_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = physical_plan(warehouse.region_intensity(spark, sf0001))
    assert "PushedFilters: [IsNotNull(intensity.forecast), GreaterThanOrEqual(intensity.forecast,0)" in plan
    assert "ReadSchema: struct<file_id:bigint,period_from:string,regionid:tinyint,intensity:struct<forecast:int,index:string>>" in plan

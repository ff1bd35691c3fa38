"""The command line runs a scheduled job in its own process."""

from __future__ import annotations

import csv
import glob
import os
import subprocess
import sys


def test_validation_report_from_the_command_line(data_root, tmp_path):
    out = tmp_path / "reporte"
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo,
           "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    result = subprocess.run(
        [sys.executable, "-m", "farelens", "validation-report",
         "--tables", os.path.join(data_root, "sf0.001"),
         "--day", "2024-06-24", "--day", "2024-06-29", "--out", str(out)],
        cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=600)
    assert result.returncode == 0, result.stderr[-2000:]
    parts = glob.glob(str(out / "part-*.csv"))
    assert len(parts) == 1
    with open(parts[0], newline="", encoding="utf-8") as f:
        header = next(csv.reader(f))
    assert header == ["gre_nombre", "eot", "ruta_hex", "idrutaestacion",
                      "validaciones_20240624", "validaciones_20240629"]


def test_daily_services_from_the_command_line(data_root, tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo,
           "PYSPARK_SUBMIT_ARGS": (f"--master local[2] --conf spark.ui.enabled=false "
                                   f"--conf spark.sql.warehouse.dir={tmp_path / 'warehouse'} "
                                   "pyspark-shell")}
    result = subprocess.run(
        [sys.executable, "-m", "farelens", "daily-services",
         "--tables", os.path.join(data_root, "sf0.001"), "--as-of", "2024-07-03",
         "--target", "servicios_diarios"],
        cwd=str(tmp_path), env=env, capture_output=True, text=True, timeout=600)
    assert result.returncode == 0, result.stderr[-2000:]
    published = glob.glob(str(tmp_path / "warehouse" / "servicios_diarios" / "*.parquet"))
    assert published


def test_refresh_regularity_from_the_command_line(data_root, tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo,
           "PYSPARK_SUBMIT_ARGS": (f"--master local[2] --conf spark.ui.enabled=false "
                                   f"--conf spark.sql.warehouse.dir={tmp_path / 'warehouse'} "
                                   "pyspark-shell")}
    command = [sys.executable, "-m", "farelens", "refresh-regularity",
               "--tables", os.path.join(data_root, "sf0.001"), "--as-of", "2024-07-03",
               "--target", "promedio_diario_operacion"]
    result = subprocess.run(command, cwd=str(tmp_path), env=env, capture_output=True,
                            text=True, timeout=600)
    assert result.returncode == 0, result.stderr[-2000:]
    assert "recomputed: anual, mensual, semanal" in result.stdout
    assert glob.glob(str(tmp_path / "warehouse" / "promedio_diario_operacion" / "*.parquet"))

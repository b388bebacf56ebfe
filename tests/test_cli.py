"""Test running jobs from the command line, with job parameters passed as options."""

import pytest

from tests.support.compare import collect_rows
from tillwork.cli import JOBS, main


def test_passes_options_to_job_and_writes_result(spark, small_dir, output_dir):
    options = [
        "--category",
        "",
        "--min-price",
        "45.50",
        "--max-price",
        "80",
        "--max-stock",
        "3",
    ]
    main(["find_products", small_dir, *options, "--result-dir", output_dir])
    assert collect_rows(spark.read.parquet(output_dir), "id") == [(3,), (4,)]


@pytest.mark.usefixtures("spark")
def test_prints_result_by_default(small_dir, capsys):
    main(["best_selling_products", small_dir, "--k", "1", "--with-ties"])
    stdout = capsys.readouterr().out
    assert "Kablo" in stdout and "Roman" in stdout and "Kulaklık" not in stdout


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_invalid_value_error_includes_option_name(capsys):
    with pytest.raises(SystemExit):
        main(["find_products", "anywhere", "--min-price", "cheap"])
    assert "--min-price: 'cheap' is not a valid decimal" in capsys.readouterr().err

from staylake.__main__ import _reports, main


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    names = {line.split()[0] for line in out.splitlines() if line.strip()}
    assert names == set(_reports())
    assert {"top_listings", "run_all_layers", "listing_conversion_funnel"} <= names


def test_report_prints_rows(spark, data_dir, capsys):
    assert main(["report", "occupancy_rate", f"{data_dir}/sf0.001", "--show", "3"]) == 0
    assert "occupancy_rate" in capsys.readouterr().out


def test_warehouse_from_a_folder(spark, data_dir, tmp_path, capsys):
    assert main(["warehouse", f"{data_dir}/sf0.001", str(tmp_path / "warehouse")]) == 0
    assert sum(line.startswith("presentation") for line in capsys.readouterr().out.splitlines()) == 7

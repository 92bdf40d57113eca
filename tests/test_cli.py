from retailflow.__main__ import available_jobs, main


def test_list_prints_every_job(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(available_jobs())

import pytest

from driftwatch.sources.datasets import load_dataset


def test_csv_and_arff_files(spark, scratch):
    # Small files made up for the test.
    with open(f"{scratch}/d.csv", "w") as f:
        f.write("at1,at2,cl\n1.5,2,0\n,3.25,1\n")
    with open(f"{scratch}/d.arff", "w") as f:
        f.write("@relation r\n% comment\n@attribute at1 numeric\n@attribute at2 numeric\n@attribute cl {0,1}\n\n"
                "@data\n\n1.5,2,0\n% inside\n?,3.25,'1'\n")
    csv = load_dataset(spark, f"{scratch}/d.csv")
    arff = load_dataset(spark, f"{scratch}/d.arff")
    assert csv.columns == ["at1", "at2", "cl"] and arff.columns == ["at1", "at2", "cl"]
    assert dict(arff.dtypes)["at1"] == "double" and dict(arff.dtypes)["cl"] == "string"
    rows = sorted((r.at2, r.at1, r.cl) for r in arff.collect())
    assert rows == [(2.0, 1.5, "0"), (3.25, None, "1")]
    assert sorted((r.at2, r.at1) for r in csv.collect()) == [(2.0, 1.5), (3.25, None)]
    with pytest.raises(ValueError):
        load_dataset(spark, f"{scratch}/d.txt")

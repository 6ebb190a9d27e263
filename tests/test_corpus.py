import glob

# Made-up corpus lines in the three layouts, with odd lines.
STD = [
    "-DOCSTART- -X- -X- O", "", "Vireo NNP B-NP B-ORG", "Breeze-446 NNP I-NP B-MODEL", "Boot NN I-NP B-PRODUCT-DESC",
    ". . O O", "", "", "bad line", "In IN B-PP O", "Rosé JJ B-NP I-COLOR", "x NN I-NP X-BRAND",
]
PADDED = ["With      NN    I-NP  O", "Ostby     NNP   B-NP  I-ORG", "Ultra-1   NNP   I-NP  I-MODEL", ".         .     O     O", "Tail      NN    I-NP  O"]
TABBED = ["-DOCSTART- -X- -X- O", "RV15-XS-Blue\tNNP\tI-NP\tI-PRODUCT-SKU\t", "Pellick Hiking Boot-XS-Blue\tNNP\tI-NP\tI-PRODUCT-DESC", ". . O O"]


def lines(spark):
    rows = []
    for name, body in (("c/std_1.conll", STD), ("c/padded_2.conll", PADDED), ("c/tabbed_3.conll", TABBED)):
        rows += [(name, i + 1, line) for i, line in enumerate(body)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_csv_keeps_spaces_at_the_edges(spark, tmp_path):
    from quarry.sources.writers import write_csv

    write_csv(spark.createDataFrame([(" Ana ",)], "name string"), f"{tmp_path}/out")
    assert spark.read.text(f"{tmp_path}/out").where("value = ' Ana '").count() == 1

"""The cleaning job from raw export files: header CSV and JSON Lines."""

import os
from recprep.sources.snapshots import read_stage

# Invented export files covering repeats, blanks, bad values and a bad line.
FILES = {
    "games.csv": """app_id,title,date_release,win,mac,linux,rating,positive_ratio,user_reviews,price_final,price_original,discount,steam_deck
1,Alpha,2020-01-15,true,false,false,Very Positive,90,1200,7.5,10.0,25.0,true
1,Alpha,2020-01-15,true,false,false,Very Positive,90,1200,7.5,10.0,25.0,true
2,Beta,2021-06-01,true,true,true,Negative,20,15,0.0,0.0,0.0,false
3,Gamma,2020-02-30,true,false,false,Unrated,50,n/a,5.0,5.0,0.0,true
4,,2019-03-03,true,false,false,Mixed,55,40,1.0,1.0,0.0,true
5,Epsilon,2022-11-20,false,true,false,Mostly Negative,30,80,20.0,20.0,0.0,false
""",
    "games_metadata.json": """{"app_id":1,"description":"  Build a city. ","tags":["Open  World","open-world","NA","",null,"Co - op"]}
{"app_id":2,"description":" ","tags":["Puzzle"]}
{"app_id":3,"description":"Dig.","tags":["NA"]}
{"app_id":5,"description":"Race.","tags":[]}
{"app_id":9,"description":"Orphan.","tags":["RPG"]}
{bad
""",
    "recommendations.csv": """app_id,helpful,funny,date,is_recommended,hours,user_id,review_id
1,0,0,2022-01-01,true,10.5,u1,r1
1,0,0,2022-01-01,true,10.5,u1,r1
1,2,0,2022-02-01,false,1.5,u1,r2
2,0,1,2022-03-01,maybe,bad,u1,r3
x,0,0,2022-04-01,true,4.0,u2,r4
2,0,0,2022-05-01,true,,u3,r5
3,0,0,2022-06-01,true,2.0,u9,r6
""",
    "users.csv": """user_id,products,reviews
u1,6,3
u2,0,1
u3,4,1
u4,,2
""",
    "tag_synonyms.csv": """tag_key,synonym
co-op,Cooperative
""",
}


def write_files(folder):
    os.makedirs(folder, exist_ok=True)
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)


def test_cli_runs_and_fails_cleanly(spark, tmp_path):
    from recprep.cli import main

    folder = str(tmp_path / "raw")
    write_files(folder)
    root = str(tmp_path / "lake")
    assert main(["--exports", "--source", folder, "--root", root, "--hashing-encoder",
                 "--run-id", "2024-01-01T00-00-00"]) == 0
    assert read_stage(spark, root, "featurestore", "2024-01-01T00-00-00", "user_features").count() == 3
    # A missing source fails the run with status 1 and leaves the first run intact.
    assert main(["--source", str(tmp_path / "nothing"), "--root", root, "--hashing-encoder",
                 "--run-id", "2024-01-02T00-00-00"]) == 1
    assert read_stage(spark, root, "clean", "2024-01-01T00-00-00", "games").count() == 4

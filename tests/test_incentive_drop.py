"""Test that an incentive drop's Merkle proofs verify as they would on-chain and that publishing is atomic."""

import pytest
from pyspark.sql.functions import lit

from tests.support.chain import hash_words, word
from tests.support.expected_reports import build_merkle_tree
from tidebook.cli import main
from tidebook.operators.merkle import build_merkle_proofs
from tidebook.plans.incentive_drop import publish_drop
from tidebook.plans.validation import IntegrityError
from tidebook.sources.store import Store


@pytest.mark.parametrize("n_leaves", [1, 4, 5, 37])
def test_tiled_merkle_proofs_match_reference_tree(spark, n_leaves):
    leaves = [hash_words(word(i)) for i in range(n_leaves)]
    rows = [(position, bytes.fromhex(leaf[2:])) for position, leaf in enumerate(leaves)]
    proofs_df = build_merkle_proofs(
        spark.createDataFrame(rows, "position long, leaf binary"), tile_levels=2
    ).orderBy("position")
    expected_root, expected_proofs = build_merkle_tree(leaves)
    assert [
        [f"0x{node.hex()}" for node in (*row.proof, row.root)]
        for row in proofs_df.collect()
    ] == [[*proof, expected_root] for proof in expected_proofs]


def test_every_claim_verifies_against_funded_root(spark, store, backup):
    budget = 10**30
    main(
        [
            "incentives",
            "--store",
            store.root,
            "--tables",
            backup.folder,
            "--budget",
            str(budget),
        ],
        spark,
    )
    published_store = Store(spark, store.root)
    claims, (funding,) = (
        published_store["drop_claims"].collect(),
        published_store["drop_funding"].collect(),
    )
    for claim in claims:
        node = hash_words(
            word(claim.claim_index), claim.account, word(int(claim.amount))
        )
        for sibling in claim.proof:
            node = hash_words(*sorted([node, sibling]))
        assert node == claim.root == funding.root and 2 ** (len(claim.proof) - 1) < len(
            claims
        )
    assert (int(funding.total), funding.claim_count) == (
        sum(int(claim.amount) for claim in claims),
        len(claims),
    )
    assert funding.total > budget and -int(funding.total) % budget < 1000


def test_over_budget_drop_is_not_published(spark, store, monkeypatch):
    points_df = spark.range(2).selectExpr(
        "'pool' AS pool_key_hash", "string(id) AS account", "'1' AS points"
    )
    monkeypatch.setattr(
        "tidebook.plans.incentive_drop.liquidity_points", lambda _: points_df
    )
    monkeypatch.setattr("tidebook.analytics.incentives.share_of", lambda *_: lit(6))
    with pytest.raises(
        IntegrityError, match="12 out of a budget of 11"
    ), store.transaction() as tx:
        publish_drop(tx, {}, budget=11)
    assert store.version == 0

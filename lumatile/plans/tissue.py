"""Training, scoring and saving the tissue classifier."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lumatile.operators.image_set import ImageSet
from lumatile.operators.mri import tensors, tissue
from lumatile.operators.mri.masking import brain_masks
from lumatile.operators.staging import checkpoint
from lumatile.sources.files import claim_output_folder
from lumatile.sources.store import save

log = logging.getLogger(__name__)


def extract_tissue_features(volumes: ImageSet, gradients: DataFrame) -> DataFrame:
    """Extract per-voxel classifier features from an ordinary least-squares tensor fit."""
    scans = tensors.attach_design_rows(volumes, gradients)
    masks = brain_masks(scans.where("is_b0").load())
    fits = tensors.fit_tensors(scans, masks, weighted=False, fit_outside=True)
    return tissue.extract_voxel_features(tensors.decompose_tensors(fits))


def train_tissue_classifier(
    volumes: ImageSet, gradients: DataFrame, labels: DataFrame, output_dir: str
) -> DataFrame:
    """Train a classifier on manual labels and predict the tissue of all brain and labelled voxels.

    Every fifth voxel is held out of training. Saves the per-tissue `accuracy` table and the `model`.
    To classify new subjects, apply the model with `tissue.classify_tissues` to the output of
    `extract_tissue_features`.
    """
    features = extract_tissue_features(volumes, gradients)
    labelled = features.join(
        tissue.get_consensus_labels(labels), tissue.VOXEL_KEYS, "left"
    )
    eligible = labelled.where("inside OR truth IS NOT NULL")
    voxels = checkpoint(eligible.selectExpr("*", "(x + y + z) % 5 = 0 AS held_out"))

    model = tissue.train_classifier(voxels.where("truth IS NOT NULL AND NOT held_out"))
    if model is not None:
        model.write().overwrite().save(
            claim_output_folder(labels.sparkSession, f"{output_dir}/model")
        )
    predictions = tissue.classify_tissues(voxels, model)
    _report_accuracy(predictions.where("held_out AND truth IS NOT NULL"), output_dir)
    return predictions.select(*tissue.VOXEL_KEYS, "truth", "held_out", "predicted")


def _report_accuracy(held_out: DataFrame, output_dir: str) -> None:
    scores = held_out.rollup("truth").agg(
        expr("count(*) AS n_voxels"), expr("avg(int(predicted = truth)) AS accuracy")
    )
    for true_label, n_voxels, accuracy in save(
        scores, f"{output_dir}/accuracy"
    ).collect():
        log.info(
            "held-out accuracy on %d voxels of %s: %.3f",
            n_voxels,
            true_label or "any tissue",
            accuracy,
        )

"""The sequence autoencoder: saved bundles, distributed scoring and distributed training."""

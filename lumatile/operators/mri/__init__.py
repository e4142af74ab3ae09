"""Diffusion MRI operators for masking, denoising, tensor fitting and tissue classification."""

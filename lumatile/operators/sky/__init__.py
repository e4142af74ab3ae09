"""Sky imaging: from sensor exposures to calibrated images, warps, coadds and sources."""

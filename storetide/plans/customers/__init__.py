"""Customer segmentation, visit frequency and retention."""

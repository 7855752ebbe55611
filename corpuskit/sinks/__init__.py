"""Writers: generation-based output locations, sorted text and packed stores."""

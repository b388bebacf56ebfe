"""Extract conversations from varied record layouts and render them in one chat template with a loss mask."""

"""Growth, audience and behaviour analyses, implemented as DataFrame transformations."""

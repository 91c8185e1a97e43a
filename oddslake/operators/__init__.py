"""DataFrame-to-DataFrame transforms, free of I/O."""

"""DataFrame -> DataFrame transforms. Each works on a batch frame and on a streaming
frame alike; watermarks have no effect on batch frames."""

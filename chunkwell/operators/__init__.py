"""DataFrame transformations. Operators do not read tables themselves; jobs pass in their inputs."""

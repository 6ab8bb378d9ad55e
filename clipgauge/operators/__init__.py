"""DataFrame transformations shared by the analyses, jobs and models."""

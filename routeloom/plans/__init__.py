"""End-to-end pipelines that run the jobs of several layers in order. Any scheduler can trigger them."""

"""Structured Streaming jobs on the live feed of fixes and on watched folders.

Fixes come weeks or years late and all of them count, so no job sets a watermark, and none keeps
streaming state: a batch is compared with the parts of the stored tables that hold its keys. Each job
keeps tables of a `Warehouse` current, and resumes from its checkpoint there when started again. With
`every=None` it stops once it has caught up; with `every="1 minute"` it keeps running.
"""

SELECT department, stamp, title, caption FROM caps
